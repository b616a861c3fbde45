"""Tests for the token store's Parquet layout and for full and partial reads."""

import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pricelake.llm.queries import stored_tokens
from pricelake.llm.token_store import StorageLayout, TokenStore
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.test_scale import get_query_plan

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 300) for seed in range(200)),
    generate_text(0, 40_000),
    "last",
]


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    ("encoding", "named"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_token_ids_in_order_with_requested_layout(
    spark, tmp_path, vocabulary, ids_of, encoding, named
):
    layout = StorageLayout(
        encoding, row_group_bytes=40_000, page_bytes=16_000, page_rows=8
    )
    unordered_df = documents(spark, TEXTS).repartition(4)
    TokenStore.write(unordered_df, str(tmp_path), vocabulary, layout=layout)
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(tmp_path, "tokens").glob("*.parquet"))
    ]
    stored_ids = [ids for file in files for ids in file.read()["ids"].to_pylist()]
    assert stored_ids == [*map(ids_of, TEXTS)]
    assert len(files) > 1 and files[0].num_row_groups > 1
    row_group = files[0].metadata.row_group(0)
    ids_column = row_group.column(row_group.num_columns - 1)
    assert (
        named in ids_column.encodings
        and ids_column.has_offset_index
        and row_group.column(0).has_column_index
    )


@pytest.mark.usefixtures("small_batches")
def test_partial_reads_use_predicate_pushdown_and_column_pruning(
    spark, tmp_path, vocabulary, ids_of
):
    store = TokenStore.write(documents(spark, TEXTS), str(tmp_path), vocabulary)
    corpus_ids = [token for text in TEXTS for token in ids_of(text)]
    end = len(corpus_ids)
    for start, stop in [
        (0, 1),
        (3, 9),
        (500, 120_000),
        (end - 5, end + 9),
        (7, 7),
        (end, end + 9),
    ]:
        rows = sorted(values(store.read_tokens(start, stop), "start", "ids"))
        assert [token for _, ids in rows for token in ids] == corpus_ids[start:stop]
    assert "GreaterThan(shard_to,3)" in get_query_plan(store.read_tokens(3, 9))
    plan = get_query_plan(
        store.read().filter("doc_id = 20").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,20)" in plan and "ids:array" not in plan


def test_handles_edge_case_doc_ids_and_conflicting_metadata_columns(
    spark, tmp_path, vocabulary
):
    edge_case_rows = [(None, "a"), (5, "b c"), (5, "b c"), (-1, None)]
    input_df = make_df(spark, "doc_id long, text string", edge_case_rows)
    docs_df = with_conflicting_columns(input_df, "ids", "shard", "origin")
    store = TokenStore.write(
        docs_df, str(tmp_path), vocabulary, metadata=["ids", "shard"]
    )
    assert sorted(values(store.read(), "start", "doc_id", "metadata.ids")) == [
        (start, doc_id, "mine")
        for start, doc_id in [(0, -1), (1, 5), (4, 5), (7, None)]
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(docs_df, str(tmp_path), vocabulary)


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("texts", [TEXTS, []], ids=["odd", "empty"])
def test_stored_tokens_reports_offsets_and_checksums(spark, tmp_path, ids_of, texts):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    ids = [np.array(ids_of(text), "<u4") for text in texts]
    offsets = itertools.accumulate(map(len, ids), initial=0)
    expected = list(
        zip(itertools.count(), offsets, map(len, ids), map(zlib.crc32, ids))
    )
    assert sorted(values(stored_tokens(spark, str(tmp_path)))) == expected
