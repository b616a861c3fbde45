"""Test quality metrics against brute force, and the classifier on held-out documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pricelake.llm.quality import (
    QualityModel,
    assess_quality,
    fit_quality_model,
    filter_by_quality,
)
from pricelake.llm.queries import read_corpus_table
from pricelake.llm.sampling import sample_labelled_documents
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_df,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, quality int"
HIGH_SCORE_MODEL = QualityModel.constant(0.9)


def measures_of(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    alphabet = [*"aab é#<😀\xa0\r\x0c", " ", " ", "\n", "\n"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c",
        "a b c",
        "a b c",
        generate_text(1, 150_000),
        "x " * 300_000,
    ]
    scored_df = assess_quality(documents(spark, texts), HIGH_SCORE_MODEL)
    assert values(scored_df, *METRIC_COLUMNS) == [*map(measures_of, texts)]


def test_thresholds_are_inclusive(spark):
    unique_words = [f"w{n}" for n in range(50)]
    word_lists = [
        unique_words,
        unique_words[:49],
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    docs_df = documents(spark, map(" ".join, word_lists))
    threshold_model = QualityModel.constant(0.5)
    low_score_model = QualityModel.constant(0.4)
    assert values(assess_quality(docs_df, threshold_model), "kept") == [
        True,
        False,
        True,
        False,
    ]
    assert filter_by_quality(docs_df, low_score_model).isEmpty()


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    export = str(data_root / "sf0.1")
    docs_df, labels_df = (
        read_corpus_table(spark, export, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.filter("doc_id % 3 > 0"), max_rows=800)
    holdout_labels_df = labels_df.filter("doc_id % 3 = 0").selectExpr(
        "doc_id", "quality AS good"
    )
    holdout_df = docs_df.join(holdout_labels_df, "doc_id")
    scored_df = assess_quality(holdout_df, model).filter("n_words >= 50")
    y_true, y_prob, y_pred = np.array(
        values(scored_df, "good", "quality", "kept"), float
    ).T
    assert (y_pred == y_true).mean() > 0.99
    assert ((y_prob - y_true) ** 2).mean() < 0.01
    assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.02)


@pytest.mark.usefixtures("small_batches")
def test_score_is_independent_of_other_rows(spark):
    weights = (
        np.random.default_rng(1)
        .normal(size=len(HIGH_SCORE_MODEL.weights))
        .astype(np.float32)
    )
    texts = [text for seed in range(20) for text in (generate_text(seed), "ab ab", "é")]
    scored_df = assess_quality(documents(spark, texts), QualityModel(weights, 0.0))
    assert len(set(values(scored_df, "text", "quality"))) == len(set(texts))


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, None), (None, 0), (2, 7)]])
def test_falls_back_to_base_rules_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, [generate_text(1), generate_text(2), None])
    model = fit_quality_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert values(filter_by_quality(docs_df, model), "doc_id") == [0, 1]


def test_training_sample_respects_row_and_character_limits(spark):
    docs_df = documents(spark, [f"{n:010}" for n in range(300)])
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, int(n < 30)) for n in range(300)])
    for max_rows, max_chars, expected in [(40, 10**6, 20), (200, 200, 10)]:
        sample = sample_labelled_documents(
            docs_df.union(docs_df), labels_df, "quality", max_rows, max_chars
        )
        assert Counter(values(sample.rows, "label")) == {0: expected, 1: expected}
        assert sample.totals == (270, 30)


def test_handles_conflicting_columns_null_ids_duplicates_and_empty_input(spark):
    base_df = make_df(
        spark, "doc_id long, text string", [(None, generate_text(1))] * 2 + [(1, None)]
    )
    docs_df = with_conflicting_columns(base_df, "KEPT", "_kept", "n_words")
    assert values(
        assess_quality(docs_df, HIGH_SCORE_MODEL), "kept", "_kept", "n_words"
    ) == [
        *[(True, "mine", 120)] * 2,
        (False, "mine", 0),
    ]
    assert (
        filter_by_quality(docs_df, HIGH_SCORE_MODEL).collect() == docs_df.collect()[:2]
    )
    assert assess_quality(docs_df.limit(0), HIGH_SCORE_MODEL).isEmpty()
