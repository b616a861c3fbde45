"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the export directory containing
`documents` and `labels`. All stages except the last preserve their input columns, including any
extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.mixing import mix_sources, plan_mix
from pricelake.llm.packing import pack_documents
from pricelake.llm.quality import fit_quality_model, filter_by_quality
from pricelake.llm.queries import (
    PIECE_COLUMNS,
    SEQUENCE_TOKENS,
    get_packing_vocabulary,
    read_corpus_table,
)
from pricelake.llm.secret_scan import redact_secrets
from pricelake.llm.simhash import drop_near_duplicates
from pricelake.sources.scratch import replace_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and low-quality documents, including null and empty ones.

    The classifier is trained on the export's labelled documents. Duplicate rows are kept or
    dropped together.
    """
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(docs, fit_quality_model(training_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate cluster.

    Documents are linked when their SimHash Hamming distance is at most 3. Duplicate rows fall in
    the same cluster, as do all null and empty texts.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled documents keep their `doc_id`. A null source is treated as a separate source.
    """
    return mix_sources(docs, plan_mix(docs), annotate=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token IDs of every row, including duplicates, into 4096-token sequences.

    Null or empty text produces only the end-of-text token. Only `doc_id` and `text` are read.
    """
    packed_df = pack_documents(
        docs.select("doc_id", "text"), get_packing_vocabulary(), SEQUENCE_TOKENS
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids")).select(
        *PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized as Parquet in shared scratch storage and deleted once the
    next stage has finished with it.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir), name)
    return docs
