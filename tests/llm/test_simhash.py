"""Test fingerprints, bit-sliced Hamming distances and connected components against brute force."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from pricelake.llm.bit_planes import iter_pairs_within_radius, build_spanning_forest
from pricelake.llm.queries import near_duplicates, read_corpus_table
from pricelake.llm.simhash import (
    add_fingerprints,
    drop_near_duplicates,
    add_component_ids,
    find_near_duplicate_groups,
)
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_df,
    with_conflicting_columns,
)


def fingerprint_of(text: str | None, size: int = 3) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42)
        for i in shingle_starts
    ]
    votes = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def reference_components(fingerprints: list[int], radius: int = 3) -> list[int]:
    unsigned = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius
    labels = np.arange(len(unsigned))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def generate_fingerprint_cluster(
    rng: random.Random, size: int, max_flips: int, bits=range(64)
) -> list[int]:
    """Generate fingerprints that differ from a random centre in at most `max_flips` of `bits`."""
    centre = rng.getrandbits(64)
    flips = (rng.sample(bits, rng.randint(0, max_flips)) for _ in range(size))
    return [centre ^ sum(1 << bit for bit in flipped) for flipped in flips]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_brute_force(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\tB\nc",
        "É a b c",
        "a a a a a b",
        generate_text(1),
        generate_text(2, 120_000),
    ]
    actual = values(add_fingerprints(documents(spark, texts), size), "fingerprint")
    assert [value % 2**64 for value in actual] == [
        fingerprint_of(text, size) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_slicing_finds_exact_pairs_within_radius_per_bucket(radius):
    fingerprints = generate_fingerprint_cluster(random.Random(radius), 400, 5)
    bounds = [0, 1, 64, 128, 130, 333, 400]
    pair_batches = iter_pairs_within_radius(
        np.array(fingerprints, np.uint64), np.array(bounds), radius
    )
    assert sorted(
        pair for left, right in pair_batches for pair in zip(left, right)
    ) == [
        (i, j)
        for start, end in itertools.pairwise(bounds)
        for i, j in itertools.combinations(range(start, end), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_dense_bucket_yields_one_edge_per_non_root_fingerprint():
    members, roots = build_spanning_forest(np.arange(2048), np.array([0, 2048]), 3)
    assert members.tolist() == list(range(1, 2048)) and not roots.any()


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("max_bucket", [64, 8192])
def test_components_are_exact_regardless_of_bucket_splitting(
    spark, configure, max_bucket
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(4)
    chain = list(itertools.accumulate(range(20), lambda acc, step: acc ^ 7 << 3 * step))
    fingerprints = [
        *generate_fingerprint_cluster(rng, 300, 5),
        *generate_fingerprint_cluster(rng, 200, 6, range(0, 64, 5)),
        *chain,
        *chain,
    ]
    rng.shuffle(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = make_df(spark, "doc_id long, fingerprint long", enumerate(signed))
    actual = values(
        add_component_ids(df, max_bucket=max_bucket), "doc_id", "component_id"
    )
    assert sorted(actual) == list(enumerate(reference_components(fingerprints)))


def test_sample_corpus_near_duplicates_match_brute_force(spark, data_root):
    export = str(data_root / "sf0.01")
    docs_df = read_corpus_table(spark, export, "documents")
    ids, texts = zip(*sorted(values(docs_df, "doc_id", "text")))
    fingerprints = [*map(fingerprint_of, texts)]
    expected = [
        (d, f"{fp:016x}", ids[c])
        for d, fp, c in zip(ids, fingerprints, reference_components(fingerprints))
    ]
    assert sorted(values(near_duplicates(spark, export))) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    original = generate_text(1, 4000)
    other = generate_text(2)
    null_id_text = generate_text(3)
    rows = [
        (7, original),
        (3, original + " more"),
        (None, original),
        (4, other),
        (4, other),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        (9, None),
        (8, " "),
        (7, generate_text(4)),
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    docs_df = with_conflicting_columns(docs_df, "fingerprint", "_identity")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(map(rows.index, values(deduplicated_df, "doc_id", "text"))) == [
        1,
        3,
        5,
        8,
        9,
    ]
    component_ids = values(find_near_duplicate_groups(docs_df), "component_id")
    assert sorted(component_ids, key=str) == [3, 3, 3, 4, 4, 7, 8, 8, None, None]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
