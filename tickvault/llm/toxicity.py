"""A toxicity classifier trained with weak supervision.

1. The built-in lexicons and patterns are extended with lexicons mined from any available labels,
   which provides voters for languages other than English.
2. The voters run on all documents. A generative label model estimates their accuracies and
   correlations from the vote pattern counts.
3. The label model's posteriors become soft labels for a sample used to train a logistic regression.
   This classifier mines its own terms, so it can learn words that no voter covers. Only the
   classifier is used to score documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    log,
    substring,
    when,
    zeroifnull,
)

from tickvault.llm.columns import sanitize_text
from tickvault.llm.label_model import LabelModel, fit_label_model
from tickvault.llm.optimize import minimize, sigmoid
from tickvault.llm.sampling import sample_by_hash, sample_labelled_texts
from tickvault.llm.simhash import hash_shingles
from tickvault.llm.tasks import map_slices, map_texts, iter_slices
from tickvault.llm.toxic_voters import (
    STEM_WILDCARD,
    Voters,
    TokenizedBatch,
    match_patterns,
)
from tickvault.scaling.keyed import first_per_key, union_by_name
from tickvault.scaling.scratch import materialize

# Vote pattern counts are collected to the driver, and there are up to 2**MAX_VOTERS patterns.
MAX_VOTERS = 20

_STEM_LENGTHS = range(3, 8)
_WORDS_PER_STEM = 3
# Thresholds on a mined term's precision and its log-likelihood ratio against the base rate.
_MIN_PRECISION = 0.7
_SURE_PRECISION = 0.9
_MIN_EVIDENCE = 12.0
# Thresholds that turn peak hits per window and hit rate, pooled over all terms, into binary features.
_PEAK_STEPS = (1, 2, 3, 5)
_SHARE_STEPS = (0.002, 0.005, 0.01)
_TERM_PENALTY, _OTHER_PENALTY = 2.0, 0.1


def _extract_features(
    terms: list[str], patterns: list[str], texts: pa.Array
) -> pa.Array:
    """Return each text's active feature indices, ordered as terms, hit thresholds, patterns and intercept."""
    tokens = TokenizedBatch(texts)
    term_indices = tokens.term_of(terms)
    peak_hits, hit_rate = tokens.intensity(term_indices >= 0)
    threshold_features = [peak_hits >= threshold for threshold in _PEAK_STEPS] + [
        hit_rate >= threshold for threshold in _SHARE_STEPS
    ]
    extra_features = np.column_stack(
        [
            *threshold_features,
            *match_patterns(texts, patterns),
            np.ones(len(texts), bool),
        ]
    )
    num_features = len(terms) + extra_features.shape[1]
    hits = np.flatnonzero((term_indices >= 0)[tokens.ids])
    text_indices, extra_indices = extra_features.nonzero()
    flat_indices = np.union1d(
        tokens.owner[hits] * num_features + term_indices[tokens.ids[hits]],
        text_indices * num_features + len(terms) + extra_indices,
    )
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * num_features)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (flat_indices % num_features).astype(np.int32)
    )


def _compute_log_odds(features: pa.Array, weights: np.ndarray) -> np.ndarray:
    text_indices = features.value_parent_indices().to_numpy()
    feature_indices = features.flatten().to_numpy()
    return np.bincount(text_indices, weights[feature_indices], len(features))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the voters and label model used to train it."""

    terms: list[str]
    weights: np.ndarray
    voters: Voters
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored as having no hits."""
        featurize = partial(
            _extract_features, self.terms, list(self.voters.patterns.values())
        )
        weights = self.weights
        return map_slices(
            lambda texts: pa.array(
                sigmoid(_compute_log_odds(featurize(texts), weights))
            ),
            pa.float64(),
            sanitize_text(text),
        )


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame | None, sample_size: int
) -> DataFrame:
    """Sample labelled and random documents, returning their ``text`` and ``label`` (null if unknown).

    Texts are deduplicated per label by their minimum shingle hash. Otherwise every rare word in a
    heavily duplicated text would look like a strong predictor.
    """
    sampled_ids_df = sample_by_hash(
        documents.select("doc_id").distinct(), sample_size, "doc_id"
    )
    texts_df = documents.select("doc_id", "text", lit(None).cast("int").alias("label"))
    texts_df = texts_df.join(
        broadcast(sampled_ids_df.toDF("chosen")),
        col("doc_id").eqNullSafe(col("chosen")),
        "left_semi",
    )
    if labels is not None:
        texts_df = union_by_name(
            texts_df, sample_labelled_texts(documents, labels, sample_size)
        )
    min_hash = map_texts(
        lambda text: hash_shingles(text, 3).view(np.int64).min(initial=2**63 - 1),
        pa.int64(),
        "text",
    )
    hashed_df = texts_df.select(
        sanitize_text("text").alias("text"), "label", min_hash.alias("family")
    )
    return materialize(first_per_key(hashed_df, ["family", "label"], ["text"]))


def _aggregate_word_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_slices(batch["text"]):
            tokens = TokenizedBatch(batch["text"][batch_slice])
            vocab_size = len(tokens.vocabulary)
            text_indices, word_ids = np.divmod(
                pa.array(tokens.owner * vocab_size + tokens.ids).unique().to_numpy(),
                vocab_size,
            )
            toxic_counts = np.bincount(
                word_ids,
                batch["target"][batch_slice].to_numpy()[text_indices],
                vocab_size,
            ).astype(float)
            yield pa.record_batch(
                {
                    "word": tokens.vocabulary,
                    "toxic": toxic_counts,
                    "texts": np.bincount(word_ids, minlength=vocab_size),
                }
            )


def mine_terms(examples: DataFrame, max_terms: int) -> list[Row]:
    """Find the words and stems in ``text`` that are associated with a high ``target`` (0 to 1).

    Returns the top ``max_terms`` by log-likelihood ratio, as rows of ``term`` and ``precision``.
    """
    partial_counts_df = examples.select("text", "target").mapInArrow(
        _aggregate_word_counts, "word string, toxic double, texts bigint"
    )
    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")]
    word_counts_df = materialize(
        partial_counts_df.where("texts > 0").groupBy("word").agg(*sum_exprs)
    )
    base_rate = word_counts_df.agg(
        (zeroifnull(F.sum("toxic")) + 1) / (zeroifnull(F.sum("texts")) + 2)
    ).first()[0]

    word = col("word")
    toxic_count = col("toxic")
    text_count = col("texts")
    stems = [
        when(length(word) >= n, concat(substring(word, 1, n), lit(STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    ]
    precision = F.round(toxic_count / text_count, 9)
    log_likelihood_ratio = toxic_count * log(precision / base_rate) + (
        text_count - toxic_count
    ) * log((1 + 1e-9 - precision) / (1 - base_rate))
    return (
        word_counts_df.select(
            explode(array_compact(array(word, *stems))).alias("term"),
            toxic_count,
            text_count,
        )
        .groupBy("term")
        .agg(*sum_exprs, count_if(toxic_count >= 0.5).alias("words"))
        .where(~col("term").endswith(STEM_WILDCARD) | (col("words") >= _WORDS_PER_STEM))
        .where(
            (precision >= _MIN_PRECISION)
            & (precision > base_rate)
            & (log_likelihood_ratio >= _MIN_EVIDENCE)
        )
        .orderBy(F.round(log_likelihood_ratio, 6).desc(), "term")
        .limit(max_terms)
        .select("term", precision.alias("precision"))
        .collect()
    )


def _with_mined_lexicons(
    voters: Voters, labelled_df: DataFrame, max_terms: int
) -> Voters:
    mined_lexicons: dict[str, list[str]] = {}
    for term, precision in mine_terms(
        labelled_df.withColumn("target", col("label").cast("double")), max_terms
    ):
        name = f"{'sure' if precision >= _SURE_PRECISION else 'likely'}_{'stems' if term.endswith(STEM_WILDCARD) else 'words'}"
        mined_lexicons.setdefault(name, []).append(term)
    return replace(voters, lexicons=voters.lexicons | mined_lexicons)


def _fit_label_model_from_votes(
    documents: DataFrame, labelled_df: DataFrame, voters: Voters
) -> LabelModel:
    bit_positions = np.arange(len(voters.names))
    if len(bit_positions) > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS} voters are supported, mined and pooled ones included"
        )

    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            voters.vote(texts, TokenizedBatch(texts)) @ (1 << bit_positions)
        )

    texts_df = union_by_name(
        documents.select("text"), labelled_df.select("text", "label")
    )
    votes_df = texts_df.select(
        map_slices(encode_votes, pa.int64(), sanitize_text("text")).alias("pattern"),
        "label",
    )
    pattern_counts = np.array(
        sorted(votes_df.groupBy("pattern", "label").count().collect(), key=str), float
    ).reshape(-1, 3)
    return fit_label_model(
        pattern_counts[:, [0]].astype(np.int64) >> bit_positions & 1,
        pattern_counts[:, 2],
        pattern_counts[:, 1],
    )


def _fit_weights(
    features: pa.Array, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    text_indices = features.value_parent_indices().to_numpy()
    feature_indices = features.flatten().to_numpy()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = _compute_log_odds(features, weights)
        loss = (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + penalties @ weights**2 / 2
        return (
            loss,
            np.bincount(
                feature_indices,
                (sigmoid(log_odds) - targets)[text_indices],
                len(weights),
            )
            + penalties * weights,
        )

    return minimize(objective, len(penalties))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = Voters(),
    sample_size: int = 10_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Train a classifier on documents and optional ``labels`` with columns ``doc_id`` and ``label`` (1: toxic).

    The label model uses vote counts from all documents. The lexicons and classifier are fitted on up
    to ``sample_size`` labelled and ``sample_size`` random documents, mining at most ``max_terms`` terms.
    Null labels are ignored. Without labels, the given ``voters`` are the only source of supervision.
    """
    sample_df = _sample_training_texts(documents, labels, sample_size)
    labelled_df = sample_df.where(isnotnull("label"))
    all_voters = _with_mined_lexicons(voters, labelled_df, max_terms)
    label_model = _fit_label_model_from_votes(documents, labelled_df, all_voters)

    def compute_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(all_voters.vote(texts, TokenizedBatch(texts)))
        )

    target = coalesce("label", map_slices(compute_posterior, pa.float64(), col("text")))
    train_df = materialize(sample_df.withColumn("target", target))
    seed_terms = [term for lexicon in voters.lexicons.values() for term in lexicon]
    terms = sorted(
        {*seed_terms, *(row.term for row in mine_terms(train_df, max_terms))}
    )
    patterns = list(voters.patterns.values())
    features = map_slices(
        partial(_extract_features, terms, patterns), pa.list_(pa.int32()), col("text")
    )
    features_df = train_df.select(
        "family", "label", "target", features.alias("features")
    )
    train_table = sample_by_hash(
        features_df, 2 * sample_size, "family", "label"
    ).toArrow()

    num_extra_features = len(_PEAK_STEPS) + len(_SHARE_STEPS) + len(patterns) + 1
    penalties = np.repeat(
        [_TERM_PENALTY, _OTHER_PENALTY], [len(terms), num_extra_features]
    )
    weights = _fit_weights(
        train_table["features"].combine_chunks(),
        train_table["target"].to_numpy(),
        penalties,
    )
    return ToxicityModel(terms, weights, all_voters, label_model)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with its toxicity ``score``, without a shuffle.

    Every row is scored, including duplicates and rows with null or empty text or a null id. Other
    columns are ignored, and empty input returns no rows.
    """
    return documents.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score strictly below ``threshold``, preserving all columns."""
    return documents.where(model.score("text") < threshold)
