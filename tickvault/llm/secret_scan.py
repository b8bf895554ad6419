"""Detect credentials in text and filter out false positives with a random forest.

A permissive regex extracts candidates, most of which are digests, identifiers or placeholders. A
random forest trained on labelled findings classifies them. The model is trained with MLlib and then
converted to a column expression, so the scan is one pass of DataFrame functions without a shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    right,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tickvault.functions.barriers import with_optimizer_barrier
from tickvault.llm.columns import bind_once, regex_match_spans, sanitize_text
from tickvault.llm.personal_data import replace_spans
from tickvault.llm.sampling import sample_by_hash
from tickvault.scaling.scratch import materialize, new_scratch_path

# Matches a quoted or assigned value of 8+ characters, or a token of 16+ that is not a plain word.
CANDIDATE_PATTERN = (
    r"""(?<=[=:]\x20?["'])[^\s"']{8,}+(?=["'])"""
    r"""|(?<![\w+/-])(?:(?=[\w+/-]{16})|(?<==)(?=[\w+/-]{8}))(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++={0,2}"""
)
CONTEXT_CHARS = 48
SECRET_MASK = "[SECRET]"
_FEATURE_INPUT_COLUMNS = ("path", "value", "before", "after")

# Words that are common in identifiers and placeholders but rare in random keys.
DICTIONARY = """
    abstract access account action adapter admin api app application array async auth base bucket buffer
    build cache call change check class client code component config connection content context controller
    count create data database debug default delete demo dev document dummy element enter error event
    example factory fake field file filter format function get handler header here host http image index
    input insert instance item json key layer list listener load local main manager max message method
    model module name node number object option output page param parse password path placeholder private
    process prod provider public query read release replace report request resource response result sample
    secret server service session set size source stack state status storage stream string table target
    template test text the thread time token type update url user util value version view window with
    worker write your
""".split()
# Keyword patterns matched against a finding's surrounding text and its path.
_CONTEXT_PATTERNS = (
    r"token|secret|passw|pwd|credential|bearer|auth|api.?key|access.?key|private.?key",
    r"sha\d|md5|hash|digest|checksum|commit|revision|etag|integrity|uuid|(?:\b|_)id\b",
    r"example|sample|dummy|fake|placeholder|replace",
)
_PATH_PATTERNS = (
    r"test|fixture|mock|example|sample|docs?/|readme",
    r"lock|\.sum$|\.min\.|vendor|changelog",
    r"\.env|config|settings|secret|credential|deploy",
)


def _extract_candidates(text: Column) -> Column:
    """Return the candidate matches, each with the context before and after it on the same line."""

    def trim_context(match: Column) -> Column:
        before = substring_index(right(match["before"], lit(CONTEXT_CHARS)), "\n", -1)
        after = substring_index(left(match["after"], lit(CONTEXT_CHARS)), "\n", 1)
        span_fields = [match[name].alias(name) for name in ("value", "start", "end")]
        return struct(*span_fields, before.alias("before"), after.alias("after"))

    return transform(regex_match_spans(text, CANDIDATE_PATTERN), trim_context)


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``path``, ``start``, ``end``, ``value``, ``before`` and ``after``.

    Label some of these rows with a boolean ``is_secret`` column to use them as training data.
    """
    return documents.select(
        "doc_id",
        col(path_col).alias("path"),
        inline(bind_once(sanitize_text("text"), _extract_candidates)),
    )


def _build_features(**overrides: Column) -> Column:
    """Build a finding's feature array from its columns, substituting any passed in ``overrides``."""
    path, value, before, after = (
        sanitize_text(overrides.get(name, col(name)).cast("string"))
        for name in _FEATURE_INPUT_COLUMNS
    )

    def normalize(count: Column) -> Column:
        return count / greatest(length(value), lit(1))

    def match_ratio(text: Column, pattern: str) -> Column:
        return normalize(length(text) - length(regexp_replace(text, pattern, "")))

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    features = [
        length(value),
        # Rates of character class transitions, letter/digit transitions and repeated characters.
        normalize(regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))),
        normalize(regexp_count(value, lit("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"))),
        normalize(regexp_count(value, lit(r"(.)(?=\1)"))),
        *[
            match_ratio(value, char_class)
            for char_class in ("[0-9]+", "[A-Z]+", "[0-9a-fA-F]+", "[-_/.]+")
        ],
        match_ratio(lower(value), dictionary_pattern),
        *[lower(path).rlike(pattern) for pattern in _PATH_PATTERNS],
        *[
            lower(context).rlike(pattern)
            for context in (before, after)
            for pattern in _CONTEXT_PATTERNS
        ],
        before.rlike(r"""[=:]\s*["']?$"""),
    ]
    return array(*[feature.cast("double") for feature in features])


def _array_literal(values: list, element_type: str) -> Column:
    return split(lit(",".join(map(repr, values))), ",").cast(f"array<{element_type}>")


@dataclass(frozen=True)
class Forest:
    """A random forest with its nodes stored as parallel lists. A leaf's child indices point to itself."""

    depth: int
    roots: list[int]
    feature: list[int]
    threshold: list[float]
    at_most: list[int]
    above: list[int]
    secret_share: list[float]

    def probability(self, features: Column) -> Column:
        """Return the fraction of secrets in the leaf selected by ``features``, averaged over all trees."""
        split_feature, left_child, right_child = (
            _array_literal(values, "int")
            for values in (self.feature, self.at_most, self.above)
        )
        threshold = _array_literal(self.threshold, "double")
        leaf_probability = _array_literal(self.secret_share, "double")

        def average_trees(values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return when(
                    values[split_feature[node]] <= threshold[node], left_child[node]
                ).otherwise(right_child[node])

            def add_tree_score(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + leaf_probability[
                        aggregate(array_repeat(lit(0), self.depth), root, descend)
                    ]
                )

            return aggregate(
                _array_literal(self.roots, "int"), lit(0.0), add_tree_score
            ) / len(self.roots)

        return bind_once(features, average_trees)


def fit_forest(
    findings: DataFrame,
    sample_size: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 8,
) -> Forest:
    """Train a random forest on at most ``sample_size`` distinct findings.

    Expects the columns ``path``, ``value``, ``before``, ``after`` and ``is_secret``. Unlabelled rows
    are ignored, and other nulls are treated as empty strings. Without training data no candidate can
    be ruled out, so the returned model scores every candidate as 1.
    """
    columns = [*_FEATURE_INPUT_COLUMNS, "is_secret"]
    train_df = sample_by_hash(
        findings.select(*columns).where(isnotnull("is_secret")).distinct(),
        sample_size,
        *columns,
    )
    train_df = materialize(
        train_df.select(
            _build_features().alias("features"),
            col("is_secret").cast("double").alias("label"),
        )
    )
    if train_df.isEmpty():
        return Forest(0, [0], [0], [0.0], [0], [0], [1.0])
    spark = findings.sparkSession
    model_path = new_scratch_path(findings.sparkSession, "forest")
    classifier = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=0)
    classifier.fit(train_df.withColumn("features", array_to_vector("features"))).save(
        model_path
    )

    nodes = sorted(
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    node_indices = {(node.treeID, node.id): index for index, node in enumerate(nodes)}
    return Forest(
        max_depth,
        roots=[node_indices[node.treeID, 0] for node in nodes if node.id == 0],
        feature=[max(0, node.split.featureIndex) for node in nodes],
        threshold=[math.fsum(node.split.leftCategoriesOrThreshold) for node in nodes],
        at_most=[
            node_indices.get((node.treeID, node.leftChild), index)
            for index, node in enumerate(nodes)
        ],
        above=[
            node_indices.get((node.treeID, node.rightChild), index)
            for index, node in enumerate(nodes)
        ],
        secret_share=[
            sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1.0)
            for node in nodes
        ],
    )


def score_findings(
    findings: DataFrame, forest: Forest, threshold: float = 0.5
) -> DataFrame:
    """Add the model's ``score`` to each finding, and set ``is_secret`` if it is at least ``threshold``."""
    scored_df = findings.drop("score").select(
        "*", with_optimizer_barrier(score=forest.probability(_build_features()))
    )
    return scored_df.withColumn("is_secret", col("score") >= threshold)


def scan_secrets(
    documents: DataFrame,
    forest: Forest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Find and score all candidates in each full text. ``path_col`` names the file path or source column.

    Offsets are in code points and end-exclusive. Null or empty texts have no candidates, and a null
    path is treated as empty. Duplicate rows and rows with null ids each produce their own findings.
    Other columns are ignored, and empty input returns no rows.
    """
    return score_findings(find_candidates(documents, path_col), forest, threshold)


def redact_secrets(
    documents: DataFrame,
    forest: Forest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Mask the secrets that :func:`scan_secrets` detects, keeping all rows and columns. Null text stays null.

    Scanning, scoring and redaction run per row, without a shuffle.
    """

    def is_secret(candidate: Column) -> Column:
        feature_inputs = {
            name: candidate[name] for name in ("value", "before", "after")
        }
        return (
            forest.probability(_build_features(path=col(path_col), **feature_inputs))
            >= threshold
        )

    def redact(text: Column) -> Column:
        secrets = F.filter(_extract_candidates(text), is_secret)
        spans = transform(
            secrets, lambda secret: secret.withField("replacement", lit(SECRET_MASK))
        )
        return bind_once(spans, lambda bound_spans: replace_spans(text, bound_spans))

    return documents.withColumn("text", bind_once(make_valid_utf8("text"), redact))
