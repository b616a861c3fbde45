"""Sentence-level toxicity scoring from document labels using multiple-instance learning.

A sentence is toxic with probability sigmoid(bias + sum of its term weights). A document is toxic
if any of its sentences is, modelled as a noisy-OR. Fitting this model to document labels yields
sentence scores without sentence-level labels.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.columns import add_text_columns
from pricelake.llm.fitting import minimise, sigmoid
from pricelake.llm.sampling import count_labels, sample_labelled_documents
from pricelake.llm.texts import (
    Texts,
    sizes_to_offsets,
    is_space,
    to_list_array,
    offsets_to_segment_ids,
)
from pricelake.sources.scratch import materialize

STEM_LETTERS = 5

_SCORES_SCHEMA = (
    "score double, offending array<struct<start long, end long, score double>>"
)
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_NEGLIGIBLE_WEIGHT = 0.1
# Prior log-odds that a sentence is toxic. The fitted bias is regularised towards this value.
_PRIOR_BIAS = -4.0


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, excluding ASCII, Latin-1, general and CJK punctuation."""
    mask = _IS_LETTER.take(data)
    starts = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    is_two_byte = data[starts] == 0xC2
    three_byte = starts[~is_two_byte & (data[starts + 1] == 0x80)]
    mask[
        np.concatenate(
            [
                starts[is_two_byte],
                starts[is_two_byte] + 1,
                three_byte,
                three_byte + 1,
                three_byte + 2,
            ]
        )
    ] = False
    return mask


class _TokenizedSentences:
    """The lowercased words of a text batch, grouped into sentences.

    A sentence ends at a newline, or at `.`, `!` or `?` followed by whitespace. Each word yields up
    to two terms: the word itself and a stem (its prefix plus `*`) shared by its inflections.
    """

    def __init__(self, texts: Texts):
        self.texts = Texts.of(pc.utf8_lower(texts.to_arrow()))
        data = self.texts.data
        self.words = self.texts.runs(_word_byte_mask(data))
        vocab, word_ids = self.words.distinct()
        stems = pc.utf8_replace_slice(vocab, STEM_LETTERS, np.iinfo(np.int32).max, "*")
        stems = pc.if_else(
            pc.greater_equal(pc.utf8_length(vocab), STEM_LETTERS), stems, None
        )
        self.terms = pa.concat_arrays([vocab, stems])
        self.terms_of_words = np.stack([word_ids, word_ids + len(vocab)], axis=1)

        is_sentence_end = data == ord("\n")
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_sentence_end[:-1] |= is_terminator[:-1] & is_space(data[1:])
        is_sentence_start = np.zeros(len(word_ids) + 1, bool)
        is_sentence_start[
            np.searchsorted(self.words.starts, np.flatnonzero(is_sentence_end))
        ] = True
        is_sentence_start[self.words.bounds] = True
        self.word_bounds = np.flatnonzero(is_sentence_start)
        self.text_bounds = np.searchsorted(self.word_bounds, self.words.bounds)

    def _pairs(
        self, term_ids: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (segment id, term id) pairs for the word segments given by `offsets`."""
        term_ids = term_ids.fill_null(-1).to_numpy()
        word_terms = term_ids[self.terms_of_words]
        n_terms = int(term_ids.max(initial=0)) + 1
        word_indices, term_slots = np.nonzero(word_terms >= 0)
        segment_ids = np.searchsorted(offsets, word_indices, "right") - 1
        pairs = np.sort(segment_ids * n_terms + word_terms[word_indices, term_slots])
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_terms)

    def distinct_terms(self) -> pa.ListArray:
        """Return the distinct terms in each text."""
        encoded = self.terms.dictionary_encode()
        text_ids, term_ids = self._pairs(encoded.indices, self.words.bounds)
        offsets = np.searchsorted(text_ids, np.arange(len(self.texts) + 1))
        return to_list_array(encoded.dictionary.take(term_ids), offsets)

    def hits(self, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence id, term id) pairs for lexicon matches."""
        return self._pairs(pc.index_in(self.terms, lexicon), self.word_bounds)

    def spans(self, sentence_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return each sentence's code point span, from its first word through its last."""
        first_words = self.word_bounds[sentence_ids]
        last_words = self.word_bounds[sentence_ids + 1] - 1
        ends = (
            self.words.starts[last_words]
            + np.diff(self.words.pieces.bounds)[last_words]
        )
        return self.texts.code_points(
            np.stack([self.words.starts[first_words], ends]), text_ids
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of toxic terms. Sentences with no matching term are non-toxic.

    `leak` is the baseline hazard of a toxic label not explained by any sentence. It is independent
    of text length, so a long clean document scores no higher than a short one.
    """

    lexicon: pa.Array
    weights: np.ndarray
    bias: float
    leak: float

    def score(self, texts: Texts, min_sentence_score: float) -> list:
        sentences = _TokenizedSentences(texts)
        sentence_ids, term_ids = sentences.hits(self.lexicon)
        candidates, inverse = np.unique(sentence_ids, return_inverse=True)
        logits = self.bias + np.bincount(
            inverse, self.weights[term_ids], len(candidates)
        )
        text_ids = np.searchsorted(sentences.text_bounds, candidates, "right") - 1
        hazards = self.leak + np.bincount(text_ids, np.logaddexp(0, logits), len(texts))

        probs = sigmoid(logits)
        is_flagged = probs >= min_sentence_score
        fields = (
            *sentences.spans(candidates[is_flagged], text_ids[is_flagged]),
            probs[is_flagged],
        )
        offending = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        offsets = np.searchsorted(text_ids[is_flagged], np.arange(len(texts) + 1))
        return [-np.expm1(-hazards), to_list_array(offending, offsets)]


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count `toxic` and `clean` documents for each `term` found in at least two documents."""
    with_terms = add_text_columns(
        sample,
        "text",
        "terms array<string>",
        lambda texts: [_TokenizedSentences(texts).distinct_terms()],
    )
    return (
        with_terms.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter("toxic + clean >= 2")
    )


def _select_toxic_terms(
    counts: DataFrame, n_clean: int, n_toxic: int, n_tested: int, max_terms: int
) -> list[str]:
    """Select the terms most associated with toxic documents, using the G-test of independence.

    With n terms tested, one is expected to reach G = 2 ln n by chance, so that is the threshold.
    """

    def g_contribution(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    threshold = 2 * math.log(max(n_tested, 2))
    term_rate = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    g_statistic = sum(
        g_contribution(F.col(name), total * term_rate)
        + g_contribution(total - F.col(name), total * (1 - term_rate))
        for name, total in (("toxic", n_toxic), ("clean", n_clean))
    )
    candidates = counts.filter(
        (F.col("toxic") >= 2) & (F.col("toxic") > n_toxic * term_rate)
    )
    significant = candidates.withColumn("evidence", g_statistic).filter(
        F.col("evidence") >= threshold
    )
    return [
        row.term
        for row in significant.orderBy(F.desc("evidence"), "term").take(max_terms)
    ]


@dataclass(frozen=True)
class _Bags:
    """Training documents as bags of sentences, with the sentence and document id of each match."""

    labels: np.ndarray
    documents: np.ndarray
    sentences: np.ndarray
    terms: np.ndarray

    @classmethod
    def collect(cls, sample: DataFrame, lexicon: pa.Array) -> "_Bags":
        def find_matches(texts: Texts) -> list[pa.Array]:
            sentences = _TokenizedSentences(texts)
            sentence_ids, term_ids = sentences.hits(lexicon)
            offsets = np.searchsorted(sentence_ids, sentences.text_bounds)
            relative_ids = (
                sentence_ids - sentences.text_bounds[offsets_to_segment_ids(offsets)]
            )
            return [
                to_list_array(relative_ids, offsets),
                to_list_array(term_ids, offsets),
            ]

        rows = add_text_columns(
            sample, "text", "sentences array<int>, terms array<int>", find_matches
        )
        rows = (
            rows.drop("text")
            .toArrow()
            .sort_by([("draw", "ascending"), ("label", "ascending")])
        )
        doc_ids = offsets_to_segment_ids(
            sizes_to_offsets(pc.list_value_length(rows["terms"]).to_numpy())
        )
        sentence_ids, term_ids = (
            pc.list_flatten(rows[key]).to_numpy() for key in ("sentences", "terms")
        )
        return cls(
            rows["label"].to_numpy(), doc_ids, doc_ids << 32 | sentence_ids, term_ids
        )

    def only(self, term_mask: np.ndarray) -> "_Bags":
        """Return the same documents with only the terms selected by `term_mask`, reindexed."""
        match_mask = term_mask[self.terms]
        new_ids = np.cumsum(term_mask) - 1
        return _Bags(
            self.labels,
            self.documents[match_mask],
            self.sentences[match_mask],
            new_ids[self.terms[match_mask]],
        )

    def fit(
        self, initial_params: np.ndarray, sample_weights: np.ndarray, ridge: float
    ) -> np.ndarray:
        """Maximise the noisy-OR likelihood over (square roots of the weights, bias, log leak).

        Squaring keeps the weights non-negative, so no term can cancel out a toxic one. The ridge
        penalty spreads weight across all terms that explain a document, rather than just one.
        """
        _, first_indices, instance_ids = np.unique(
            self.sentences, return_index=True, return_inverse=True
        )
        doc_ids = self.documents[first_indices]
        is_toxic = self.labels == 1

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            sqrt_weights = params[:-2]
            bias = params[-2]
            leak = np.exp(min(params[-1], 10.0)) + 1e-9
            weights = sqrt_weights**2
            bias_delta = bias - _PRIOR_BIAS
            logits = bias + np.bincount(instance_ids, weights[self.terms], len(doc_ids))
            softplus = np.logaddexp(0, logits)
            hazards = leak + np.bincount(doc_ids, softplus, len(is_toxic))
            probs = -np.expm1(-hazards)
            loss = sample_weights @ np.where(is_toxic, -np.log(probs), hazards)
            grad_hazard = sample_weights * np.where(is_toxic, 1 - 1 / probs, 1.0)
            grad_logit = grad_hazard[doc_ids] * np.exp(logits - softplus)
            grad_weight = (
                np.bincount(self.terms, grad_logit[instance_ids], len(sqrt_weights))
                + ridge * weights
            )
            gradient = np.r_[
                2 * sqrt_weights * grad_weight,
                grad_logit.sum() + bias_delta,
                grad_hazard.sum() * leak,
            ]
            return loss + (ridge * (weights @ weights) + bias_delta**2) / 2, gradient

        return minimise(objective, initial_params, max_steps=300)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 12_000,
    max_chars: int = 48_000_000,
    max_terms: int = 5_000,
    ridge: float = 0.1,
) -> ToxicityModel:
    """Learn toxic terms and their weights from `labels` rows of (doc_id, 0 or 1).

    The model is fitted on a sample of at most `max_rows` labelled documents and about `max_chars`
    characters. Spark counts every term in the sample and selects the top `max_terms` candidates;
    only their occurrences are collected to the driver. Frequent toxic terms can mask rare ones,
    such as those in a low-resource language, so term selection is repeated on the first model's
    false negatives. If a class is missing or no term is selected, every text gets the same score.
    """
    sample = sample_labelled_documents(docs, labels, label_col, max_rows, max_chars)
    repartitioned = sample.rows.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    rows = materialize(repartitioned, "toxicity-sample")
    n_clean, n_toxic = count_labels(rows)
    if not (n_clean and n_toxic):
        base_rate = sample.totals[1] / (sum(sample.totals) + 1)
        return ToxicityModel(
            pa.array([], pa.large_string()), np.zeros(0), 0.0, -np.log1p(-base_rate)
        )

    def fit_model(terms: list[str]) -> ToxicityModel:
        lexicon = pa.array(terms, pa.large_string())
        bags = _Bags.collect(rows, lexicon)
        sample_weights = sample.weights(bags.labels)
        initial_params = np.append(
            np.full(len(lexicon), 0.5), [_PRIOR_BIAS, _PRIOR_BIAS]
        )
        params = bags.fit(initial_params, sample_weights, ridge)
        term_mask = params[:-2] ** 2 > _NEGLIGIBLE_WEIGHT
        params = bags.only(term_mask).fit(
            params[np.append(term_mask, [True, True])], sample_weights, ridge
        )
        return ToxicityModel(
            lexicon.filter(term_mask), params[:-2] ** 2, params[-2], np.exp(params[-1])
        )

    counts = materialize(_count_document_frequencies(rows), "term-counts")
    n_tested = counts.count()
    common_terms = _select_toxic_terms(counts, n_clean, n_toxic, n_tested, max_terms)
    model = fit_model(common_terms)
    false_negatives = score_toxicity(rows.filter("label = 1"), model).filter(
        "score < 0.5"
    )
    if not (n_false_negatives := false_negatives.count()):
        return model
    residual_counts = (
        _count_document_frequencies(false_negatives)
        .drop("clean")
        .join(counts.drop("toxic"), "term")
    )
    rare_terms = _select_toxic_terms(
        residual_counts, n_clean, n_false_negatives, n_tested, max_terms
    )
    combined_terms = [*dict.fromkeys(common_terms + rare_terms)][:max_terms]
    return model if combined_terms == common_terms else fit_model(combined_terms)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    min_sentence_score: float = 0.3,
    column: str = "text",
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `offending`, its flagged sentences.

    Each flagged sentence has a `start` and exclusive `end` in code points, and a `score` of at
    least `min_sentence_score`. Scores depend only on the text, so duplicates score equally. A null
    or empty text gets the model's minimum score and no sentences. Empty input gives empty output.
    """
    return add_text_columns(
        docs,
        column,
        _SCORES_SCHEMA,
        lambda texts: model.score(texts, min_sentence_score),
    )
