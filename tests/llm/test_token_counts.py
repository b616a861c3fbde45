"""Test the separator scan against a token-by-token reference implementation."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from pricelake.llm import token_counts
from pricelake.llm.token_counts import count_tokens, list_token_files
from tests.builders import values
from tests.llm.corpora import make_df, with_conflicting_columns

END = 256
FILES = {
    "plain.bin": [5, 6, END, 7, END],
    "empty documents+é.bin": [END, END, 1, END, END],
    "unterminated.bin": [1, END, 2, 3],
    "one_long_document.bin": [9] * 200 + [END],
    "no_separator.bin": [
        0,
        1,
        0,
        1,
        0,
        1,
    ],  # A read misaligned by one byte would see separators.
    "empty.bin": [],
    "random.bin": np.random.default_rng(1)
    .choice([END, 1, 2, 3, 4, 5, 6], 300)
    .tolist(),
}


def reference_documents(name: str, ids: list[int]) -> list[tuple]:
    rows, start = [], 0
    for end, token in enumerate(ids, 1):
        if token == END or end == len(ids):
            rows.append((name[:5], len(rows), start, end - start, token == END))
            start = end
    return rows


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), (">u4", 5), ("<u2", 1 << 20)]
)
def test_counts_are_independent_of_block_boundaries(
    spark, tmp_path, monkeypatch, id_type, block_tokens
):
    monkeypatch.setattr(token_counts, "_BLOCKS_PER_STRETCH", 4)
    for name, ids in FILES.items():
        (tmp_path / name).write_bytes(np.array(ids, id_type).tobytes() + b"\x01")
    (tmp_path / "notes.txt").write_text("no tokens")
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), END, id_type, block_tokens
    )
    actual = [(path.rpartition("/")[2][:5], *rest) for path, *rest in values(counts_df)]
    assert sorted(actual) == sorted(
        row for name, ids in FILES.items() for row in reference_documents(name, ids)
    )


def test_handles_edge_case_file_listings(spark, tmp_path):
    path = str(tmp_path / "tokens.bin")
    np.array([1, END, END], "<u2").tofile(path)
    files = [(path, 6), (path, 6), (None, 6), ("x", None)]
    files_df = make_df(spark, "path string, length long", files)
    counts_df = count_tokens(
        with_conflicting_columns(files_df, "ends", "start", "size"), END
    )
    assert sorted(values(counts_df, "position", "n_tokens")) == [(0, 2), (1, 1)]
    assert count_tokens(files_df.limit(0), END).isEmpty()
    with pytest.raises(ValueError, match="must fit"):
        count_tokens(files_df, 70_000)
    with pytest.raises(PythonException, match="shorter than it was listed"):
        count_tokens(make_df(spark, "path string, length long", [(path, 8)]), END)
