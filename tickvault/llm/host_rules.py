"""Heuristic quality rules, evaluated per host.

Cheap heuristics give false positives on individual documents: price lists are full of symbols and
poems repeat lines. When most of a host's documents fail, however, the few that pass are rarely any
better. Failure rates are shrunk towards the corpus average, so that a host is not rejected on the
basis of a small sample.
"""

import operator
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    var_samp,
)

from tickvault.llm.tasks import map_texts
from tickvault.llm.urls import extract_host
from tickvault.scaling.keyed import join_lookup
from tickvault.scaling.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Word delimiters, and the characters counted as symbols.
_ASCII_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
# Minimum and maximum weight of the prior, as an equivalent number of documents.
_PRIOR_DOCUMENTS = (4.0, 200.0)


@dataclass(frozen=True)
class RuleThresholds:
    """Quality rule thresholds. The first two reject a document; all four count towards its host's failure rate.

    A host's pass rate must be at least ``min_relative_pass_rate`` times the average across hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 3
    min_relative_pass_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a predicate on the count columns that is true when the rule fails."""

        def exceeds_percent(count_col: str, percent: int) -> Column:
            return 100 * col(count_col) > percent * col("n_words")

        return {
            "short": col("n_words") < self.min_words,
            "repetitive": exceeds_percent("n_repeat_words", self.max_repeat_percent),
            "symbol_heavy": exceeds_percent(
                "n_symbols", self.max_symbols_per_100_words
            ),
            "line_repeats": exceeds_percent(
                "n_dup_lines", self.max_dup_lines_per_100_words
            ),
        }


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.__getitem__, trigrams), int, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


def _compute_text_counts(text: str) -> tuple[int, ...]:
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    n_whitespace, n_symbols = (
        len(encoded) - len(encoded.translate(None, chars))
        for chars in (_ASCII_WHITESPACE, _SYMBOLS)
    )
    return (
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    return map_texts(
        _compute_text_counts,
        pa.struct([(name, pa.int64()) for name in COUNT_COLUMNS]),
        text,
    )


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the mean and weight of a beta prior on failure rates, using the method of moments."""
    failure_rate = col("failures") / col("documents")
    moments = host_stats.agg(
        avg(failure_rate), var_samp(failure_rate), avg(1 / col("documents"))
    ).first()
    mean, variance, mean_inverse_count = (round(moment or 0.0, 9) for moment in moments)
    # Subtract sampling variance, which is high for small hosts. Only the excess reflects real differences.
    excess_variance = variance - mean * (1 - mean) * mean_inverse_count
    weight = (
        mean * (1 - mean) * (1 - mean_inverse_count) / excess_variance - 1
        if excess_variance > 0
        else np.inf
    )
    return mean, float(np.clip(weight, *_PRIOR_DOCUMENTS))


def evaluate_hosts(
    doc_stats: DataFrame, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Aggregate rows with ``host`` and the count columns into failure counts per host and rule.

    ``host_failure_rate`` is the posterior mean of the fraction of documents that fail any rule, and
    ``host_kept`` is true when that rate is at or below the threshold.
    """
    failures = rules.failures()
    host_stats = materialize(
        doc_stats.where(isnotnull("host"))
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(reduce(operator.or_, failures.values())).alias("failures"),
            *[count_if(predicate).alias(name) for name, predicate in failures.items()],
        )
    )
    prior_mean, prior_weight = _fit_beta_prior(host_stats)
    failure_rate = (col("failures") + prior_mean * prior_weight) / (
        col("documents") + prior_weight
    )
    is_kept = 1 - failure_rate >= rules.min_relative_pass_rate * (1 - prior_mean)
    return host_stats.withColumns(
        {"host_failure_rate": failure_rate, "host_kept": is_kept}
    )


def _with_text_counts(
    documents: DataFrame, passthrough_col: Column, source_col: str
) -> DataFrame:
    doc_stats = documents.select(
        passthrough_col,
        extract_host(source_col).alias("host"),
        text_counts("text").alias("counts"),
    )
    return doc_stats.select("*", "counts.*").drop("counts")


def _with_rule_results(doc_stats: DataFrame, rules: RuleThresholds) -> DataFrame:
    host_results = evaluate_hosts(doc_stats, rules).select(
        "host", "host_failure_rate", "host_kept"
    )
    failures = rules.failures()
    base_failed = failures["short"] | failures["repetitive"]
    is_kept = ~base_failed & coalesce("host_kept", lit(True))
    return join_lookup(doc_stats, host_results, "host").withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )


def apply_rules(
    documents: DataFrame,
    source_col: str = "source",
    rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return each document's counts and ``kept`` flag; ``source_col`` names the URL or host column.

    A document is rejected if it is short or repetitive (``base_failed``, which includes null or empty
    text), or if its host fails. Documents without a host skip the host check. Duplicate rows are
    counted and returned individually, extra columns are ignored, and empty input produces empty
    output. Each text is read once, in full, and is never shuffled.
    """
    results = _with_rule_results(
        materialize(_with_text_counts(documents, col("doc_id"), source_col)), rules
    )
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "host", "host_failure_rate"
    )


def filter_passing_documents(
    documents: DataFrame,
    source_col: str = "source",
    rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return the rows that :func:`apply_rules` keeps, with all their columns.

    Counts are computed twice, for the host and document checks, to avoid materializing the corpus.
    """
    return (
        _with_rule_results(
            _with_text_counts(documents, struct("*").alias("row"), source_col), rules
        )
        .where("kept")
        .select("row.*")
    )
