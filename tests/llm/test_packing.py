"""Test that sequence packing is valid, near-optimal and preserves every token ID."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelake.llm import packing
from pricelake.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from pricelake.llm.packing_plan import (
    Seating,
    pack_best_fit_decreasing,
    build_linear_groups,
    plan_batches,
)
from pricelake.llm.queries import (
    packed_pieces,
    get_packing_vocabulary,
    read_corpus_table,
)
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_df,
    with_conflicting_columns,
)


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Check (sequence, offset, length) tuples for gaps and overflow; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def test_linear_groups_have_equal_counts_and_round_lengths_up():
    assert build_linear_groups({90: 1, 80: 4, 60: 1, 50: 3}, groups=3) == {
        90: {90: 1, 80: 2},
        80: {80: 2, 60: 1},
        50: {50: 3},
    }


@pytest.mark.parametrize("seed", range(30))
def test_plan_assigns_each_piece_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 100, 4096])
    lengths = sorted(rng.choices(rng.choices(range(1, capacity + 1), k=40), k=seed**2))
    assignment = Seating.of(
        plan_batches(Counter(lengths), capacity, rng.choice([1, 5, 64]))
    )
    validate_and_count_sequences(
        zip(*assignment.seats(np.arange(len(lengths))), lengths), capacity
    )


def test_configuration_plan_finds_optimum_that_best_fit_misses():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200, 40: 1000, 30: 2000}
    exact_fit_counts = {40: 1000, 30: 2000}
    assert sum(batch.count for batch in plan_batches(exact_fit_counts, 100, 6)) == 1000
    assert (
        sum(
            batch.count for batch in pack_best_fit_decreasing([], exact_fit_counts, 100)
        )
        > 1150
    )
    assert sum(batch.count for batch in plan_batches(counts, 100, 64)) < sum(
        batch.count for batch in pack_best_fit_decreasing([], counts, 100)
    )


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    counts = {length: 10**12 // (200 + length) for length in range(1, 4097)}
    batches = plan_batches(counts, 4096, 256)
    lower_bound = sum(length * count for length, count in counts.items()) / 4096
    assert (
        len(batches) < 20_000
        and sum(batch.count for batch in batches) < 1.003 * lower_bound
    )


@pytest.mark.usefixtures("small_batches")
def test_documents_round_trip_through_packed_sequences(spark, vocabulary, ids_of):
    exact_fit = " a" * 63
    texts = [*EDGE_CASE_TEXTS, exact_fit, exact_fit + " a", generate_text(0, 20_000)]
    texts += [generate_text(num_words, num_words) for num_words in range(9)]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "piece", "IDS", "offset", "_row"
    )
    packed_df = pack_documents(docs_df, vocabulary, 64)
    columns = "doc_id", "piece", "start", "length", "sequence_id", "offset", "_row"
    rows = sorted(values(packed_df, *columns))
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert validate_and_count_sequences(
        [(row[4], row[5], row[3]) for row in rows], 64
    ) == len(sequences)
    for doc_id, pieces in itertools.groupby(rows, key=lambda row: row[0]):
        ids = []
        for _, piece, start, length, sequence_id, offset, passthrough_value in pieces:
            assert start == len(ids) == 64 * piece and passthrough_value == "mine"
            ids += np.frombuffer(sequences[sequence_id], ID_TYPE)[
                offset : offset + length
            ].tolist()
        assert ids == ids_of(texts[doc_id])
    assert len({row[0] for row in rows}) == len(texts)


@pytest.mark.usefixtures("small_batches")
def test_ranks_duplicate_rows_with_skewed_length_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(packing, "_MAX_PIECES_PER_BUCKET", 16)
    pieces_df = make_df(
        spark, "doc_id long, length int", [(None, 3)] * 300 + [(1, 7)] * 100
    )
    placements = values(pack_pieces(pieces_df, 10), "sequence_id", "offset", "length")
    assert (
        len(placements) == 400 and validate_and_count_sequences(placements, 10) == 167
    )


def test_rejects_invalid_lengths_and_handles_empty_input(spark, vocabulary):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, "length long", zip([None, 0, 5, 11])), 10)
    assert pack_documents(documents(spark, []), vocabulary, 8).isEmpty()


def test_sample_corpus_packing_is_near_optimal(spark, data_root):
    export = str(data_root / "sf0.01")
    tokenizer = Tokenizer.from_file(get_packing_vocabulary().path)
    expected = set()
    for doc_id, text in values(
        read_corpus_table(spark, export, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 4096):
            expected.add((doc_id, start, zlib.crc32(ids[start : start + 4096])))
    rows = packed_pieces(spark, export).collect()
    assert {(row.doc_id, row.start, row.ids_crc32) for row in rows} == expected
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert num_sequences <= sum(row.length for row in rows) / 4096 + 2
