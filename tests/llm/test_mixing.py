"""Test that Poisson resampling meets its targets, follows its distribution and is deterministic."""

import math
from collections import Counter

import numpy as np
import pytest

from pricelake.llm import mixing
from pricelake.llm.mixing import mix_sources, plan_mix, poisson_table
from tests.builders import values
from tests.llm.corpora import make_df, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def corpus(spark):
    """Return a skewed corpus in which 75% of the rows are short texts from one source."""
    return spark.range(0, 24_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "repeat('x', if(id % 4 > 0, 9, 29)) AS text",
        "CASE WHEN id % 4 > 0 THEN 'web' WHEN id % 8 = 0 THEN 'books' END AS source",
    )


def poisson_pmf(count: int, rate: float) -> float:
    return math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))


@pytest.mark.parametrize("rate", [1e-9, 0.3, 1.0, 7.5, 5000.0])
def test_poisson_table_matches_reference_cdf(rate):
    table = poisson_table(rate)
    pmf = [
        poisson_pmf(count, rate) for count in range(table["least"] + len(table["cdf"]))
    ]
    assert table["cdf"] == pytest.approx(np.cumsum(pmf)[table["least"] :], abs=1e-9)


def test_mix_matches_source_weights_with_poisson_copy_counts(corpus):
    plan_df = plan_mix(corpus, {"web": 1, "books": 2, None: 1, "absent": 9}, epochs=2)
    assert dict(values(plan_df, "source", "rate")) == {
        "web": 1.0,
        "books": 4.0,
        None: 2.0,
    }
    mixed_rows = values(mix_sources(corpus, plan_df), "doc_id", "source", "copy")
    source_counts = Counter(source for _, source, _ in mixed_rows)
    assert source_counts == pytest.approx(
        {"web": 18_000, "books": 12_000, None: 6_000}, rel=0.04
    )

    counts = Counter(doc_id for doc_id, _, _ in mixed_rows)
    expected = [
        (doc_id, copy) for doc_id in sorted(counts) for copy in range(counts[doc_id])
    ]
    assert sorted((doc_id, copy) for doc_id, _, copy in mixed_rows) == expected
    frequencies = np.bincount([counts[doc_id] for doc_id in range(0, 24_000, 8)]) / 3000
    assert frequencies == pytest.approx(
        [poisson_pmf(n, 4.0) for n in range(len(frequencies))], abs=0.025
    )


def test_temperature_flattens_source_distribution(corpus):
    targets = dict(values(plan_mix(corpus, temperature=2), "source", "target"))
    assert targets["web"] / targets["books"] == pytest.approx(math.sqrt(2))
    assert values(plan_mix(corpus, temperature=1), "rate") == pytest.approx([1, 1, 1])


def test_order_is_random_but_independent_of_partitioning(
    corpus, configure, monkeypatch
):
    plan_df = plan_mix(corpus)
    order = values(mix_sources(corpus, plan_df), "doc_id", "copy")
    ids = np.array(order)[:, 0]
    assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.03
    assert (ids[1:] == ids[:-1]).sum() < 10

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ENTRIES", 0)
    assert (
        values(mix_sources(corpus.repartition(5), plan_df), "doc_id", "copy") == order
    )
    assert values(mix_sources(corpus, plan_df, seed=1), "doc_id", "copy") != order


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a", "s"),
        (None, "b" * 10**6, "s"),
        (1, None, "s"),
        (2, "", "s"),
        (2, "", "s"),
    ]
    docs_df = make_df(spark, SCHEMA, [*rows, (3, "c", "unplanned")])
    docs_df = with_conflicting_columns(docs_df, "rate", "_draw", "COPY")
    plan_df = make_df(spark, "source string, rate double", [("s", 20.0), ("t", None)])
    mixed_df = mix_sources(docs_df, plan_df, annotate=False)
    counts = Counter(values(mixed_df, "doc_id", "text", "source"))
    assert counts.keys() == set(rows) and counts[2, "", "s"] % 2 == 0
    assert mixed_df.columns == docs_df.columns
    assert set(values(mixed_df, "rate", "copy")) == {("mine", "mine")}
    assert min(values(mix_sources(docs_df, plan_mix(docs_df, epochs=20)), "copy")) == 0


def test_handles_empty_input_and_rejects_negative_weights(spark, corpus):
    empty_df = make_df(spark, SCHEMA, [])
    assert mix_sources(empty_df, plan_mix(empty_df)).isEmpty()
    assert mix_sources(corpus, plan_mix(corpus, {})).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        plan_mix(corpus, {"web": -1})
