"""Score line and document quality with a conditional random field (CRF).

A short line carries little signal on its own, so the CRF also uses the features of adjacent lines
and learns how rarely quality changes from one line to the next. A document's score is the mean of
its lines' marginal probabilities, weighted by line length.
"""

import functools
import math
import operator
import string
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer

from tickvault.llm.columns import sanitize_text
from tickvault.llm.crf import LinearChainCRF, fit_crf
from tickvault.llm.sampling import sample_by_hash, sample_labelled_texts
from tickvault.llm.tasks import map_slices, strings

# Maximum consecutive lines per run, which bounds the number of lines in the training sample.
RUN_LINES = 16

_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _EMPHASIS, _SYMBOL = _CLASSES = range(7)
_NUM_WORD_FEATURES = 4
_NUM_LINE_FEATURES = 2 * (len(_CLASSES) - 1 + _NUM_WORD_FEATURES) + 3
_CONFIDENCE_INDEX = _NUM_LINE_FEATURES - 3
_RUNS_PER_CHAIN = 3
_LINE_BATCH_SIZE = 1 << 15
_RESULT_TYPE = pa.struct(
    [("score", pa.float64()), ("line_scores", pa.list_(pa.float32()))]
)


@functools.cache
def _classify_char(code_point: int) -> int:
    character = chr(code_point)
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character in "!?":
        return _EMPHASIS
    is_prose_punctuation = (
        character in ".,;:'\"()-"
        or category[0] == "P"
        and character not in string.punctuation
    )
    return _PUNCTUATION if is_prose_punctuation else _SYMBOL


def _char_class_ratios(lines: list[str], line_lengths: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _classify_char(code_point) for code_point in distinct_code_points.tolist()
    ]
    flat_indices = (
        np.repeat(np.arange(len(lines)) * len(_CLASSES), line_lengths)
        + class_lookup[code_points]
    )
    return (
        np.bincount(flat_indices, minlength=len(lines) * len(_CLASSES)).reshape(
            -1, len(_CLASSES)
        )
        / line_lengths[:, None]
    )


def _word_features(line: str) -> tuple[float, ...]:
    """Compute features for consecutive duplicate words, repeated trigrams, word length and terminal punctuation."""
    words = line.split()
    n_trigrams = max(0, len(words) - 2)
    return (
        sum(map(operator.eq, words, words[1:])) / len(words),
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / len(words),
        math.tanh(math.log(len(line) / len(words) / 6)),
        words[-1][-1] in '.?!。"”',
    )


def _split_lines(texts: pa.Array) -> tuple[list[str], list[bool], np.ndarray]:
    """Return the non-blank lines, whether each duplicates an earlier line in its text, and the line count per text."""
    lines, is_duplicate, line_counts = [], [], []
    for text in strings(texts):
        doc_lines, first_index = [line for line in text.split("\n") if line.strip()], {}
        is_duplicate += [
            first_index.setdefault(line, index) != index
            for index, line in enumerate(doc_lines)
        ]
        lines += doc_lines
        line_counts.append(len(doc_lines))
    return lines, is_duplicate, np.array(line_counts, np.int64)


def _line_lengths(lines: list[str]) -> np.ndarray:
    return np.fromiter(map(len, lines), np.int64, len(lines))


def _line_features(lines: list[str], is_duplicate: list[bool]) -> np.ndarray:
    line_lengths = _line_lengths(lines)
    word_features = np.array([_word_features(line) for line in lines]).reshape(
        -1, _NUM_WORD_FEATURES
    )
    base_features = np.hstack(
        [
            2 * np.sqrt(_char_class_ratios(lines, line_lengths)[:, _UPPER:]),
            word_features,
        ]
    )
    # Ratios are noisy for short lines, so also include a copy scaled by a length-based confidence.
    confidence = line_lengths / (line_lengths + 80)
    return np.column_stack(
        [
            base_features,
            base_features * confidence[:, None],
            confidence,
            is_duplicate,
            np.ones(len(lines)),
        ]
    ).astype(np.float32)


def _with_neighbour_features(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Append the features of the previous and next lines, zero-padded at chain boundaries."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    chain_ends = np.cumsum(chain_lengths[chain_lengths > 0])
    prev_features[chain_ends - chain_lengths[chain_lengths > 0]] = next_features[
        chain_ends - 1
    ] = 0
    return np.hstack([features, prev_features, next_features], dtype=np.float64)


def _extract_line_runs(texts: pa.Array) -> pa.Array:
    lines, is_duplicate, line_counts = _split_lines(texts)
    features_by_doc = np.split(
        _line_features(lines, is_duplicate), np.cumsum(line_counts)[:-1]
    )
    runs = [
        [
            features[start : start + RUN_LINES].tobytes()
            for start in range(0, len(features), RUN_LINES)
        ]
        for features in features_by_doc
    ]
    return pa.array(runs, pa.list_(pa.binary()))


def fit_line_model(
    documents: DataFrame, labels: DataFrame, sample_size: int = 4000
) -> LinearChainCRF:
    """Fit the CRF to ``labels``, which has columns ``doc_id`` and ``label`` (1 is good quality).

    Lines inherit their document's label. Runs from different documents are concatenated into chains,
    as the CRF would otherwise never see a label transition. Every other run is reduced to its longest
    line, so that a single line can override its neighbours. The sample has at most ``sample_size`` runs
    of ``RUN_LINES`` lines, from at most as many documents. Without labels, every line scores 0.5.
    """
    texts = sample_labelled_texts(documents, labels, sample_size)
    runs_by_doc = texts.select(
        "doc_id",
        "label",
        map_slices(
            _extract_line_runs, pa.list_(pa.binary()), sanitize_text("text")
        ).alias("runs"),
    )
    # An inner explode implies a filter, which Spark would push below the join and evaluate on all documents.
    runs = runs_by_doc.select(
        "doc_id", "label", posexplode_outer("runs").alias("place", "run")
    ).dropna()
    sample = sample_by_hash(runs, sample_size, *runs.columns).collect()

    run_features = [
        np.frombuffer(row.run, np.float32).reshape(-1, _NUM_LINE_FEATURES)
        for row in sample
    ]
    run_features[::2] = [
        run[[run[:, _CONFIDENCE_INDEX].argmax()]] for run in run_features[::2]
    ]
    features = np.vstack([np.empty((0, _NUM_LINE_FEATURES)), *run_features])
    run_lengths = np.fromiter(map(len, run_features), np.int64)
    line_labels = np.repeat(
        np.array([row.label for row in sample], np.int64), run_lengths
    )
    chain_lengths = np.bincount(
        np.arange(len(sample)) // _RUNS_PER_CHAIN, run_lengths
    ).astype(np.int64)
    return fit_crf(
        _with_neighbour_features(features, chain_lengths), chain_lengths, line_labels
    )


def _emission_scores(
    model: LinearChainCRF,
    lines: list[str],
    is_duplicate: list[bool],
    line_counts: np.ndarray,
) -> np.ndarray:
    """Score each line together with its neighbours, computing features in batches to bound memory use."""
    scores = np.empty((len(lines), 3))
    for start in range(0, len(lines), _LINE_BATCH_SIZE):
        batch = slice(start, start + _LINE_BATCH_SIZE)
        scores[batch] = (
            _line_features(lines[batch], is_duplicate[batch])
            @ model.weights.reshape(3, -1).T
        )
    # Each line contributes three scores: as the current, previous and next line.
    return (
        _with_neighbour_features(scores, line_counts)
        .reshape(-1, 3, 3)
        .trace(axis1=1, axis2=2)
    )


def _score_texts(model: LinearChainCRF, texts: pa.Array) -> pa.Array:
    lines, is_duplicate, line_counts = _split_lines(texts)
    marginals = model.smoothed(
        _emission_scores(model, lines, is_duplicate, line_counts), line_counts
    )
    line_lengths = _line_lengths(lines)
    doc_indices = np.repeat(np.arange(len(texts)), line_counts)
    scores = np.bincount(
        doc_indices, marginals * line_lengths, len(texts)
    ) / np.bincount(doc_indices, line_lengths, len(texts)).clip(min=1)
    lines = pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(line_counts)].astype(np.int32), marginals.astype(np.float32)
    )
    return pa.StructArray.from_arrays(
        [pa.array(scores), lines], fields=list(_RESULT_TYPE)
    )


def score_documents(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each document's ``score`` from 0 to 1, and ``line_scores`` for its non-blank lines.

    Null, empty or blank text has no lines and scores 0. Duplicate rows and null ids are preserved,
    extra columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    scores = map_slices(
        functools.partial(_score_texts, model), _RESULT_TYPE, sanitize_text("text")
    )
    return documents.select("doc_id", scores.alias("judged")).select(
        "doc_id", "judged.*"
    )
