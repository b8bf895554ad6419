"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only DataFrame functions.

Masking an address is not enough if the text keeps a surname that only ever co-occurs with it. An
entity in ``n`` of ``N`` documents has information content ``log(N / n)``, and the amount a term
discloses is their pointwise mutual information (PMI). When the disclosed fraction reaches a
threshold, the term is generalised to one below the threshold, or else redacted.

The protected entities are the values detected by :mod:`tickvault.llm.personal_data` and any names
listed in a :class:`SanitisationPolicy`. By default, terms are sanitised only in documents that
mention the entity, so documents without PII are never modified or shuffled. All counts cover the
whole corpus.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    format_string,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    map_from_arrays,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from tickvault.functions.barriers import with_optimizer_barrier
from tickvault.llm.columns import (
    content_hash,
    bind_once,
    regex_match_spans,
    sanitize_text,
)
from tickvault.llm.personal_data import (
    PII_TYPES,
    PII_NAME,
    PII_NUMBER,
    WORD_CHARACTER,
    find_pii_mentions,
    drop_nested_spans,
    replace_spans,
)
from tickvault.scaling.keyed import join_lookup, semi_join_batch, prune_to_batch
from tickvault.scaling.scratch import materialize

TERM_PATTERN = f"{WORD_CHARACTER}+"
REDACTION_MASK = "[REDACTED]"

_EXTRA_SPAN_KINDS = (PII_NUMBER, PII_NAME, "term")
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<kind: string, start: int, end: int, replacement: string>>)"


def leading_characters(term: Column) -> Column:
    """Generalise to a prefix, as is usual for postcodes and names: ``94110`` to ``941*``. Null for short terms."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


def make_taxonomy_generaliser(
    taxonomy: Mapping[str, str],
) -> Callable[[Column], Column]:
    """Return a function mapping a term to its parent in a small taxonomy (``insulin`` to ``medicine``), or null."""
    parent_by_term = {term.lower(): parent.lower() for term, parent in taxonomy.items()}

    def generalise(term: Column) -> Column:
        terms, parent_terms = (
            lit(list(values)).cast("array<string>")
            for values in (parent_by_term, parent_by_term.values())
        )
        return try_element_at(map_from_arrays(terms, parent_terms), term)

    return generalise


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings that control when a term discloses an entity and how the term is replaced.

    A term is sanitised if it discloses at least the ``max_disclosure`` fraction of an entity's
    information content. The two must co-occur in at least ``min_texts`` distinct texts, because a
    single co-occurrence would make every rare word appear to identify the entity. ``broader`` maps a
    lowercase term to a more general one, or to null.

    ``protected`` lists additional entities by name, such as people or diagnoses. With ``everywhere``,
    a disclosive term is sanitised even in documents that lack its entity, which shuffles all texts.
    """

    max_disclosure: float = 0.95
    min_texts: int = 2
    broader: Callable[[Column], Column] = leading_characters
    protected: tuple[str, ...] = ()
    everywhere: bool = False


def _extract_terms(text: Column, policy: SanitisationPolicy) -> Column:
    """Return a text's distinct terms and their generalisations, since both are checked for disclosure."""

    def add_generalisations(terms: Column) -> Column:
        return array_union(
            terms, transform(terms, lambda term: coalesce(policy.broader(term), term))
        )

    raw_terms = array_distinct(regexp_extract_all(text, lit(TERM_PATTERN), 0))
    return bind_once(
        transform(raw_terms, lambda term: lower(term)), add_generalisations
    )


def _find_protected_entities(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Pair each text's ``key`` with its entities that occur in at least ``policy.min_texts`` texts.

    Entities that occur in exactly the same texts have the same counts, so they are collapsed into
    one group id (``circle``). A directory page then costs no more than a page with one address.
    """
    entity_ids = transform(
        "mentions", lambda mention: concat_ws(":", mention["kind"], mention["value"])
    )
    text_entities = texts.select(
        "key", "copies", explode(array_distinct(entity_ids)).alias("entity")
    )
    group_id = content_hash(bit_xor(xxhash64("key")), bit_xor(xxhash64("key", lit(1))))
    entity_stats = (
        text_entities.groupBy("entity")
        .agg(
            group_id.alias("circle"),
            F.sum("copies").alias("with_entity"),
            count("*").alias("texts"),
        )
        .where(col("texts") >= policy.min_texts)
    )
    return (
        join_lookup(text_entities, entity_stats, "entity", "inner")
        .select("key", "circle", "with_entity")
        .distinct()
    )


def _find_disclosive_terms(
    corpus: DataFrame, texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return a (``key``, ``term``) row for each term that must be sanitised in each text."""
    protected_entities = materialize(_find_protected_entities(texts, policy))
    terms = explode_outer(_extract_terms(col("text"), policy)).alias("term")
    text_terms = materialize(
        texts.join(protected_entities, "key", "left_semi").select(
            "key", "copies", terms
        )
    )
    candidates = materialize(
        text_terms.groupBy("term").count().where(col("count") >= policy.min_texts)
    )
    corpus_terms = prune_to_batch(corpus.select(terms), candidates, ["term"])
    doc_frequencies = materialize(
        corpus_terms.groupBy("term").agg(count("*").alias("with_term"))
    )

    log_corpus_size = math.log(max(1, corpus.count()))

    def is_disclosive(cooccurrence_col: str) -> Column:
        information_content = log_corpus_size - log("with_entity")
        pmi = information_content + log(col(cooccurrence_col) / col("with_term"))
        return (information_content > 1e-9) & (
            pmi >= policy.max_disclosure * information_content
        )

    # Before counting per entity, prune terms that would be safe even if they co-occurred with every mention.
    pairs = join_lookup(
        join_lookup(text_terms, doc_frequencies, "term", "inner"),
        protected_entities,
        "key",
        "inner",
    )
    pairs = materialize(pairs.where(is_disclosive("with_entity")))
    disclosive_terms = (
        pairs.groupBy("circle", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"), count("*").alias("texts"))
        .where((col("texts") >= policy.min_texts) & is_disclosive("together"))
    )
    if policy.everywhere:
        return materialize(
            semi_join_batch(
                texts.select("key", terms),
                materialize(disclosive_terms.select("term")),
                ["term"],
            )
        )
    return materialize(
        join_lookup(pairs, disclosive_terms, ["circle", "term"], "left_semi")
        .select("key", "term")
        .distinct()
    )


def _find_term_spans(
    texts: DataFrame, disclosive_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Find the spans of disclosive terms and collect them into a ``terms`` array per text."""
    disclosure_flags = disclosive_terms.select(
        "key", col("term").alias("broader"), lit(True).alias("also_reveals")
    )
    occurrences = (
        texts.join(disclosive_terms.select("key").distinct(), "key")
        .select("key", inline(regex_match_spans(col("text"), TERM_PATTERN)))
        .select("key", "start", "end", lower("value").alias("term"))
        .join(disclosive_terms, ["key", "term"], "left_semi")
        .withColumn("broader", policy.broader(col("term")))
        .join(disclosure_flags, ["key", "broader"], "left")
    )
    replacement = coalesce(
        when(isnull("also_reveals"), col("broader")), lit(REDACTION_MASK)
    )
    span = struct(
        lit("term").alias("kind"), "start", "end", replacement.alias("replacement")
    )
    return occurrences.groupBy("key").agg(collect_list(span).alias("terms"))


def _merge_spans(mentions: Column, term_spans: Column) -> Column:
    """Return spans of the four base PII kinds, then number, name and term spans not nested in another."""

    def to_span(mention: Column) -> Column:
        return mention.dropFields("value").withField(
            "replacement", format_string("[%s]", upper(mention["kind"]))
        )

    def filter_by_kind(spans: Column, *kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def combine(spans: Column) -> Column:
        extra_spans = bind_once(
            drop_nested_spans(spans),
            lambda outer: concat(
                *[filter_by_kind(outer, kind) for kind in _EXTRA_SPAN_KINDS]
            ),
        )
        return concat(filter_by_kind(spans, *PII_TYPES), extra_spans)

    return bind_once(
        concat(
            transform(mentions, to_span), coalesce(term_spans, expr(_EMPTY_SPANS_SQL))
        ),
        combine,
    )


def _with_spans(documents: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its ``spans``."""
    text = sanitize_text("row.text")
    mentions = with_optimizer_barrier(
        mentions=find_pii_mentions(text, policy.protected)
    )
    scanned = documents.select(struct("*").alias("row")).select("row", mentions)
    is_candidate = lit(True) if policy.everywhere else size("mentions") > 0
    candidates = materialize(
        scanned.where(is_candidate).withColumn("key", content_hash(text))
    )
    distinct_texts = materialize(
        candidates.groupBy("key").agg(
            count("*").alias("copies"),
            any_value(text).alias("text"),
            any_value("mentions").alias("mentions"),
        )
    )
    disclosive_terms = _find_disclosive_terms(
        documents.select(sanitize_text("text").alias("text")), distinct_texts, policy
    )
    with_term_spans = join_lookup(
        candidates,
        materialize(_find_term_spans(distinct_texts, disclosive_terms, policy)),
        "key",
    )
    unchanged = scanned.where(~is_candidate).select(
        "row", expr(_EMPTY_SPANS_SQL).alias("spans")
    )
    return unchanged.union(
        with_term_spans.select("row", _merge_spans(col("mentions"), col("terms")))
    )


def find_spans(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each ``doc_id`` with its ``spans`` of ``kind``, ``start``, ``end`` and ``replacement``.

    Base PII spans come first, ordered by kind and start, then concatenated numbers, protected names
    and terms. Null or empty text has no spans, and long text is never truncated. Duplicate rows and
    null ids each get an output row; duplicates count as separate documents but as one distinct text.
    The disclosure threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    return _with_spans(documents.select("doc_id", "text"), policy).select(
        "row.doc_id", "spans"
    )


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return all rows and columns, with the spans from :func:`find_spans` replaced. Null text stays null."""
    row = col("row").withField(
        "text", replace_spans(make_valid_utf8("row.text"), col("spans"))
    )
    return _with_spans(documents, policy).select(row.alias("row")).select("row.*")
