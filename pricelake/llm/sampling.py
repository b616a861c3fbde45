"""Bounded, deterministic samples for fitting models that are then applied to the full dataset."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.columns import uniform_hash, sanitise_text


def sample_by_key_hash(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Return the `max_rows` rows with the lowest key hashes, out of `total_rows` input rows.

    A pre-filter reduces the input to slightly more than `max_rows`, so that each task does not
    emit its own top `max_rows`.
    """
    key_hash = uniform_hash(key)
    return (
        df.filter(key_hash < (1.2 * max_rows + 100) / max(total_rows, 1))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def count_labels(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for `label` 0 and `label` 1."""
    return tuple(
        df.select(*(F.count_if(F.col("label") == value) for value in (0, 1))).first()
    )


@dataclass(frozen=True)
class LabelledSample:
    """Sampled rows of `text`, `label` and `draw` (a hash sort key), with overall class counts."""

    rows: DataFrame
    totals: tuple[int, int]

    @property
    def base_rate(self) -> float:
        """The Laplace-smoothed positive rate, which is 0.5 when there are no labels."""
        return (self.totals[1] + 1) / (sum(self.totals) + 2)

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights with mean 1 that restore the overall class distribution."""
        weights = np.array(self.totals)[labels] / np.bincount(labels)[labels]
        return weights / weights.mean()


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_chars: int
) -> LabelledSample:
    """Return a stratified sample with at most half of `max_rows` deduplicated texts per class.

    Sampling stops for a class once it reaches half of `max_chars`; texts are never truncated.
    Null ids and labels other than 0 and 1 are ignored.
    """
    labels_df = labels.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label_col).try_cast("double").alias("label")
    )
    class_counts = count_labels(labels_df)
    negative_df, positive_df = (
        sample_by_key_hash(
            labels_df.filter(F.col("label") == value), "doc_id", max_rows // 2, count
        )
        for value, count in enumerate(class_counts)
    )
    texts_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(negative_df.union(positive_df)), "doc_id")
        .groupBy(
            sanitise_text("text").alias("text"),
            F.col("label").cast("int").alias("label"),
        )
        .agg(F.min(F.xxhash64("doc_id")).alias("draw"))
    )
    n_chars = F.length("text")
    preceding_chars = (
        F.sum(n_chars).over(Window.partitionBy("label").orderBy("draw", "text"))
        - n_chars
    )
    sample_df = texts_df.withColumn("earlier", preceding_chars).filter(
        F.col("earlier") < max_chars // 2
    )
    return LabelledSample(sample_df.drop("earlier"), class_counts)
