"""Predefined jobs that run the corpus operators on an export with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.main_text import extract_main_text, fit_block_classifier
from pricelake.llm.mixing import mix_sources, plan_mix
from pricelake.llm.neighbours import VectorIndex
from pricelake.llm.packing import pack_pieces, split_pieces
from pricelake.llm.quality import assess_quality, fit_quality_model
from pricelake.llm.secret_scan import BASE_RULES, find_secrets
from pricelake.llm.simhash import find_near_duplicate_groups
from pricelake.llm.token_store import TokenStore, ids_checksum
from pricelake.llm.tokens import Vocabulary
from pricelake.llm.toxicity import fit_toxicity_model, score_toxicity
from pricelake.sources.scratch import scratch_path

SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def get_packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the vocabulary used for packed training sequences."""
    return Vocabulary(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        by_words=True,
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, plan_mix(docs))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = split_pieces(docs, get_packing_vocabulary(tokenizer_dir), SEQUENCE_TOKENS)
    checksums_df = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksums_df, SEQUENCE_TOKENS).select(*PIECE_COLUMNS)


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids, and read back each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), 2, by_words=True
    )
    store = TokenStore.write(docs, scratch_path(spark, "token-store"), vocabulary)
    checksum = ids_checksum(spark).alias("ids_crc32")
    return store.read().select("doc_id", "start", "n_tokens", checksum)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked by Hamming distance <= 3."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return assess_quality(docs, model).drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a quarter of labels for testing."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )
