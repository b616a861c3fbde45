"""Read and write spreadsheet-compatible CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pricelake.functions.text import blank_to_null
from pricelake.sources.folders import check_safe_to_overwrite

# Quotes are escaped by doubling them, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so keep them small.
_ROWS_PER_FILE = 250_000


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory with an explicit schema, so codes keep their leading zeros.

    Values may span lines, a byte-order mark is ignored and empty strings are read as null. A
    header that does not match the schema, or a value that cannot be parsed as its type, fails the
    job instead of producing nulls.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header, overwriting the previous export."""
    check_safe_to_overwrite(df.sparkSession, path, r"part-.*\.csv")
    columns = [
        (
            blank_to_null(field.name).alias(field.name)
            if isinstance(field.dataType, StringType)
            else F.col(field.name)
        )
        for field in df.schema
    ]
    writer = df.select(columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite")
