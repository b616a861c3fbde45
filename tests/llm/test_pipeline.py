"""Test that each stage's output propagates downstream. The documents and password are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from pricelake.llm.queries import read_corpus_table
from pricelake.sources.scratch import materialize
from tests.builders import values
from tests.llm.corpora import make_df, with_conflicting_columns
from tests.llm.test_packing import validate_and_count_sequences

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def export(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def good_text(spark, export) -> str:
    docs_df, labels_df = (
        read_corpus_table(spark, export, name) for name in ("documents", "labels")
    )
    return max(
        values(docs_df.join(labels_df, "doc_id").filter("quality = 1"), "text"), key=len
    )


def test_each_stage_consumes_previous_stage_output(spark, export, good_text):
    text_with_secret = " ".join(good_text.split()[200:0:-1]) + " password=made-up-123"
    injected_rows = [
        (1000, good_text),
        (1001, "too short"),
        (1002, "spam " * 99),
        (1003, text_with_secret),
    ]
    docs_df = read_corpus_table(spark, export, "documents").union(
        make_df(
            spark,
            SCHEMA,
            [(n, text, "en", "src0", len(text)) for n, text in injected_rows],
        )
    )
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], export), name))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])

    filtered, deduplicated, redacted = (
        dict(values(df, "doc_id", "text")) for df in results[1:4]
    )
    assert filtered.keys() & dict(injected_rows) == {1000, 1003}
    assert deduplicated.items() < filtered.items() and 1000 not in deduplicated
    assert len(set(deduplicated.values())) == len(deduplicated)
    assert redacted.keys() == deduplicated.keys() and redacted[1003].endswith(
        "password=[REDACTED]"
    )
    mixed_rows = values(results[4], "doc_id", "text", "n_chars")
    assert all(
        (text, n_chars) == (redacted[d], len(redacted[d]))
        for d, text, n_chars in mixed_rows
    )
    copy_counts = Counter(doc_id for doc_id, _, _ in mixed_rows)
    assert max(copy_counts.values()) > 1
    assert Counter(values(results[5].filter("piece = 0"), "doc_id")) == copy_counts


def test_end_to_end_packing_is_near_optimal(spark, export):
    pieces = corpus_pipeline.run(spark, export).collect()
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in pieces], 4096
    )
    assert 0 < num_sequences <= sum(len(row.ids) / 4 for row in pieces) / 4096 + 2


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, export, good_text, name, stage
):
    rows = [(None,) * 5, (1, "", None, "s", 0), *[(2, good_text, "en", None, None)] * 2]
    conflicting_columns = "kept", "fingerprint", "secrets", "copy", "piece"
    docs_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), *conflicting_columns
    )
    result_df = stage(spark, docs_df, export)
    expected = {
        "quality_rules": [2, 2],
        "simhash_near_dedup": [1, 2],
        "secret_scan": [None, 1, 2, 2],
    }
    actual = Counter(values(result_df, "doc_id"))
    assert (
        actual == Counter(expected[name])
        if name in expected
        else actual.keys() <= {None, 1, 2}
    )
    assert result_df.columns == docs_df.columns or name == "best_fit_packing"
    assert stage(spark, docs_df.limit(0), export).isEmpty()
