"""Small synthetic test corpora, with nonsense words built from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.sources.parquet import literal_table

_SYLLABLES = "ba de fi go hu ka lé mi no pu ra sö ti vu wa ñe".split()

# Texts that tend to break byte-level code.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "é",
    "a\x00b",
    "😀 😀",
    "x\u00a0y\u2003 z\x1f\n\nΣ İ",
    "\n.\n",
]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate eight-word sentences, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return literal_table(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of the texts with sequential document IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal "mine"."""
    return df.select("*", *(F.lit("mine").alias(name) for name in (*names, "a.b c")))
