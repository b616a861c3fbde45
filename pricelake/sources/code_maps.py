"""Code lookup tables stored as JSON: each file is a single object mapping codes to names."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.domain import MAJOR_CITIES
from pricelake.operators.frames import union_batches
from pricelake.sources.folders import path_exists

REGION_CODE_SET = "region"


def read_code_map(
    spark: SparkSession, path: str, names: Iterable[str] | None = None
) -> DataFrame:
    """Read `code` and `code_nm` rows from a file or directory, optionally filtered to `names`.

    A missing path raises `FileNotFoundError`, and a file that is not a JSON object fails the job.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"There is no code map at {path}")
    files = spark.read.text(path, wholetext=True)
    entries = F.from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    codes = files.select(F.explode(entries).alias("code", "code_nm"))
    return codes if names is None else codes.filter(F.col("code_nm").isin(*names))


def read_code_sets(
    spark: SparkSession,
    paths: Mapping[str, str],
    major_cities: Iterable[str] = MAJOR_CITIES,
) -> DataFrame:
    """Union several code sets into one table, flagging major cities in `major_yn`."""
    codes = union_batches(
        read_code_map(spark, path).select(F.lit(code_set).alias("code_set"), "*")
        for code_set, path in paths.items()
    )
    is_major = (F.col("code_set") == REGION_CODE_SET) & F.col("code_nm").isin(
        *major_cities
    )
    return codes.withColumn("major_yn", F.coalesce(is_major, F.lit(False)))
