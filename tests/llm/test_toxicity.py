"""Tests for sentence toxicity scores learned from document labels. Small corpora use synthetic insults."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelake.llm.queries import read_corpus_table, toxicity_scores
from pricelake.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_df,
    with_conflicting_columns,
)

INSULTS = ["zorkle", "blörgh", "snazz"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Fit a model on a corpus where 20% of documents contain one insult, with some label noise."""
    rng, texts = random.Random(5), []
    for seed in range(500):
        words = generate_text(seed, rng.randrange(20, 300)).split()
        if seed % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    labels = [(seed, int((seed % 5 == 0) != (seed % 97 == 0))) for seed in range(500)]
    return fit_toxicity_model(
        documents(spark, texts), make_df(spark, LABEL_SCHEMA, labels)
    )


def test_locates_toxic_sentence_at_end_of_long_text(spark, model):
    sentences = ["İt is a “ZORKLE” indeed", "Blörgh", "Ba snazz, de"]
    texts = [
        f"{generate_text(900 + n, 10 * 100**n)} {s}! Fi go.\nHu"
        for n, s in enumerate(sentences)
    ]
    scored_rows = score_toxicity(documents(spark, texts), model).collect()
    flagged_sentences = [
        [row.text[span.start : span.end] for span in row.offending]
        for row in scored_rows
    ]
    assert flagged_sentences == [[sentence] for sentence in sentences]
    assert min(row.score for row in scored_rows) > 0.7


def test_clean_and_edge_case_texts_score_low_regardless_of_length(spark, model):
    scored_df = score_toxicity(
        documents(
            spark, [*EDGE_CASE_TEXTS, generate_text(901), generate_text(902, 100_000)]
        ),
        model,
    )
    assert all(
        0 <= row.score < 0.3 and not row.offending
        for row in scored_df.drop("text").collect()
    )


def test_learns_both_rare_and_common_insults(spark):
    insults = ["Zorkle."] * 100 + ["Snazz."] * 3 + [""] * 200
    train_df = documents(
        spark,
        [f"{generate_text(seed, 40)} {word}" for seed, word in enumerate(insults)],
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(seed, int(bool(word))) for seed, word in enumerate(insults)],
    )
    test_df = documents(
        spark, [f"{generate_text(900)} {word}" for word in ("Zorkle.", "Snazz.", "")]
    )
    common, rare, clean = values(
        score_toxicity(test_df, fit_toxicity_model(train_df, labels_df)), "score"
    )
    assert min(common, rare) > 0.5 and clean < 0.1


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    lexicon = pa.array(["bad", "worse"], pa.large_string())
    fixed_model = ToxicityModel(
        lexicon, weights=np.log([3, 9]), bias=-math.log(3), leak=0.0
    )
    docs_df = documents(
        spark, ["Bad bad.", "Bad. Fine. Worse?", "bad worse", "Bad bad."]
    )
    scored_df = score_toxicity(
        with_conflicting_columns(docs_df, "SCORE", "offending"), fixed_model
    )
    assert values(scored_df, "score") == pytest.approx([0.5, 1 - 0.5 * 0.25, 0.9, 0.5])
    assert score_toxicity(docs_df.limit(0), fixed_model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, None), (None, 1)], [(0, 1), (1, 0), (2, 0)]]
)
def test_insufficient_labels_produce_constant_score(spark, labels):
    docs_df = documents(spark, [generate_text(1), None, generate_text(2)])
    fitted_model = fit_toxicity_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    (score,) = set(values(score_toxicity(docs_df, fitted_model), "score"))
    assert 0 <= score < 0.5


def test_high_precision_and_recall_on_held_out_documents(spark, data_root):
    export_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, export_dir, "labels")
    labeled_df = toxicity_scores(spark, export_dir).join(labels_df, "doc_id")
    toxic, predicted = np.array(
        values(labeled_df.filter("held_out"), "toxic", "predicted")
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    export_dir = str(data_root / "sf0.01")
    (tmp_path / "documents.parquet").symlink_to(f"{export_dir}/documents.parquet")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df = read_corpus_table(spark, export_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    expected, actual = (
        sorted(values(toxicity_scores(spark, d))) for d in (export_dir, str(tmp_path))
    )
    assert expected == actual
