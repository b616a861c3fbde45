"""Quality filtering with fixed length and repetition limits and a calibrated n-gram classifier."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.columns import SLICE_BYTES, add_text_columns, unused_column_names
from pricelake.llm.fitting import dot, fit_logistic, log_loss, minimise, sigmoid
from pricelake.llm.sampling import sample_labelled_documents
from pricelake.llm.texts import (
    Runs,
    Texts,
    sizes_to_offsets,
    is_space,
    offsets_to_segment_ids,
    segment_sums,
    is_utf8_start_byte,
)

SYMBOLS = b"#*$%&|<>"
CHARACTER_ORDERS = (3, 4)

_HASH_BITS = 18
# Two reserved buckets follow the hashed ones: one for a consecutively repeated word, and one for an
# n-gram that would run past the end of its text. The weight of the latter stays zero.
_STUTTER = 1 << _HASH_BITS
_PAST_END = (1 << _HASH_BITS) + 1
_NUM_BUCKETS = _PAST_END + 1
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5


@dataclass(frozen=True)
class _Words:
    """Words in a batch of texts, each with a dictionary id and a hash stable across slices."""

    runs: Runs
    numbers: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Words":
        runs = texts.words()
        distinct_words, word_ids = runs.distinct()
        word_bytes = distinct_words.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, word_bytes), np.uint32, len(word_bytes)
        )
        return cls(runs, word_ids, hashes[word_ids])


def _ngram_buckets(tokens: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the hash bucket of the n-gram starting at each token (word hash or code point)."""
    hashes = (tokens + np.uint32(order << 24)) * _HASH_MULTIPLIER
    for shift in range(1, order):
        hashes[:-shift] ^= tokens[shift:]
        hashes *= _HASH_MULTIPLIER
    buckets = hashes >> np.uint32(32 - _HASH_BITS)
    for shift in range(1, order):
        buckets[(offsets[1:] - shift)[np.diff(offsets) >= shift]] = _PAST_END
    return buckets


def _ngram_families(
    texts: Texts, words: _Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (buckets, text offsets) for word unigrams, bigrams and each character n-gram order."""
    yield _ngram_buckets(words.hashes, words.runs.bounds, 1), words.runs.bounds
    bigrams = _ngram_buckets(words.hashes, words.runs.bounds, 2)
    bigrams[:-1][
        (words.numbers[:-1] == words.numbers[1:]) & (bigrams[:-1] != _PAST_END)
    ] = _STUTTER
    yield bigrams, words.runs.bounds
    code_points = np.frombuffer(str(texts.data, "utf-8").encode("utf-32-le"), "<u4")
    offsets = sizes_to_offsets(texts.count(is_utf8_start_byte(texts.data)))
    for order in CHARACTER_ORDERS:
        yield _ngram_buckets(code_points, offsets, order), offsets


@dataclass(frozen=True)
class QualityModel:
    """Calibrated quality classifier: log odds are a bias plus each n-gram family's mean weight."""

    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, probability: float) -> "QualityModel":
        return cls(
            np.zeros(_NUM_BUCKETS, np.float32),
            float(np.log(probability / (1 - probability))),
        )

    def chances(self, texts: Texts, words: _Words) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        for buckets, offsets in _ngram_families(texts, words):
            sums = segment_sums(self.weights.take(buckets), offsets, float)
            margins += sums / np.maximum(np.diff(offsets), 1)
        return sigmoid(margins)


class _NgramFrequencyMatrix:
    """Sparse matrix of relative n-gram frequencies for a training sample, stored in CSR chunks."""

    def __init__(self, texts: Texts):
        self.size = len(texts)
        self.parts = []
        start_row = 0
        for chunk in texts.slices(SLICE_BYTES):
            rows = slice(start_row, start_row + len(chunk))
            for buckets, offsets in _ngram_families(chunk, _Words.of(chunk)):
                flat_indices = (
                    offsets_to_segment_ids(offsets) * _NUM_BUCKETS + buckets
                )[buckets != _PAST_END]
                flat_indices, counts = np.unique(flat_indices, return_counts=True)
                text_indices, columns = np.divmod(flat_indices, _NUM_BUCKETS)
                frequencies = (counts / np.diff(offsets)[text_indices]).astype(
                    np.float32
                )
                row_offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
                self.parts.append((rows, row_offsets, columns, frequencies))
            start_row = rows.stop

    def times(self, weights: np.ndarray) -> np.ndarray:
        margins = np.zeros(self.size)
        for rows, offsets, columns, frequencies in self.parts:
            margins[rows] += segment_sums(
                weights.take(columns) * frequencies, offsets, float
            )
        return margins

    def transposed_times(self, margin_grads: np.ndarray) -> np.ndarray:
        gradient = np.zeros(_NUM_BUCKETS)
        for rows, offsets, columns, frequencies in self.parts:
            np.add.at(
                gradient,
                columns,
                np.repeat(margin_grads[rows], np.diff(offsets)) * frequencies,
            )
        return gradient


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to log odds (Platt, 1999)."""
    pos_weight = weights[labels == 1].sum()
    neg_weight = weights[labels == 0].sum()
    targets = np.where(
        labels == 1, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    return fit_logistic(
        features, targets, np.array([1.0, 0.0]), 0.1 / len(labels), weights
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 2000,
    max_chars: int = 8_000_000,
    l2_penalty: float = 1e-6,
) -> QualityModel:
    """Fit hashed n-gram logistic regression to `labels` of (doc_id, 0 or 1), and calibrate it.

    Training uses a sample of at most `max_rows` labelled documents and about `max_chars`
    characters, of which a quarter is held out for calibration. If the sample lacks either class,
    return a constant model that predicts the smoothed positive rate.
    """
    sample = sample_labelled_documents(docs, labels, label_col, max_rows, max_chars)
    rows = sample.rows.toArrow().sort_by(
        [(key, "ascending") for key in ("label", "draw", "text")]
    )
    targets = rows["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        return QualityModel.constant(sample.base_rate)
    frequencies = _NgramFrequencyMatrix(Texts.of(rows["text"].combine_chunks()))
    held_out = (np.arange(len(targets)) - np.searchsorted(targets, targets)) % 4 == 3

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        loss, margin_grads = log_loss(
            frequencies.times(weights) + bias, targets, ~held_out
        )
        gradient = frequencies.transposed_times(margin_grads) + l2_penalty * weights
        return loss + l2_penalty * dot(weights, weights) / 2, np.append(
            gradient, margin_grads.sum()
        )

    fitted_params = minimise(
        objective, np.zeros(_NUM_BUCKETS + 1), max_steps=60, tolerance=1e-4
    )
    weights, bias, (slope, intercept) = (
        fitted_params[:-1],
        fitted_params[-1],
        (1.0, 0.0),
    )
    if len(np.unique(held_out_targets := targets[held_out])) == 2:
        margins = (frequencies.times(weights) + bias)[held_out]
        slope, intercept = _fit_platt_scaling(
            margins, held_out_targets, sample.weights(held_out_targets)
        )
    return QualityModel(
        (slope * weights).astype(np.float32), float(slope * bias + intercept)
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct (left, right) pair as a dense integer id."""
    pairs = left * (right.max(initial=0) + 1) + right
    return pa.array(pairs).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeated_words(words: _Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    text_indices = offsets_to_segment_ids(words.runs.bounds)
    word_ids = words.numbers
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    first_word_keys = text_indices[starts] * len(word_ids) + word_ids[starts]
    trigram_ids = _factorize_pairs(
        _factorize_pairs(first_word_keys, word_ids[starts + 1]), word_ids[starts + 2]
    )
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    covered[repeat_starts] = covered[repeat_starts + 1] = covered[repeat_starts + 2] = (
        True
    )
    return segment_sums(covered, words.runs.bounds)


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = texts.runs(texts.data != ord("\n"))
    line_mask = lines.pieces.count(~is_space(lines.pieces.data)) > 0
    _, first_occurrences = np.unique(
        _factorize_pairs(offsets_to_segment_ids(lines.bounds), lines.distinct()[1]),
        return_index=True,
    )
    line_mask[first_occurrences] = False
    return segment_sums(line_mask, lines.bounds)


def _compute_quality_metrics(
    texts: Texts, model: QualityModel, thresholds: QualityThresholds
) -> dict[str, np.ndarray]:
    words = _Words.of(texts)
    n_words = np.diff(words.runs.bounds)
    n_repeat_words = _count_repeated_words(words)
    too_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    quality = model.chances(texts, words)
    return {
        "n_words": n_words,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (quality >= thresholds.min_quality),
        "quality": quality,
    }


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    column: str = "text",
) -> DataFrame:
    """Add text metrics, a `quality` score (the probability of good quality) and a `kept` flag.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters in SYMBOLS, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words in repeated trigrams. `base_failed` flags a text that is too short
    or too repetitive; any other text is kept if its quality meets the threshold.

    Rows are scored independently without a shuffle, so duplicate rows get identical results and
    empty input gives empty output. A null or empty text has no words and fails. Thresholds are
    inclusive.
    """

    def compute_metrics(texts: Texts) -> list[np.ndarray]:
        metrics = _compute_quality_metrics(texts, model, thresholds)
        return [
            metrics["n_words"],
            texts.count(is_utf8_start_byte(texts.data) & ~is_space(texts.data)),
            texts.count(np.isin(np.arange(256), list(SYMBOLS)).take(texts.data)),
            _count_duplicate_lines(texts),
            *(
                metrics[name]
                for name in ("n_repeat_words", "base_failed", "kept", "quality")
            ),
        ]

    return add_text_columns(docs, column, _METRICS_SCHEMA, compute_metrics)


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    column: str = "text",
) -> DataFrame:
    """Return the rows that `assess_quality` would keep, with the input columns unchanged."""
    (kept_col,) = unused_column_names(docs, "kept")
    flagged_df = add_text_columns(
        docs,
        column,
        f"{kept_col} boolean",
        lambda texts: [_compute_quality_metrics(texts, model, thresholds)["kept"]],
    )
    return flagged_df.filter(F.col(kept_col)).drop(kept_col)
