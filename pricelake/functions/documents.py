"""Helpers for reading JSON documents whose schema varies from row to row.

The provider sometimes sends an object instead of an array, or an array instead of a string.
A fixed struct schema would silently drop such values, so documents are parsed into Spark's variant
type and each value is cast explicitly once its JSON type is known.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END_SENTINEL = "pricelake:end-of-document"


@dataclass(frozen=True)
class Json:
    """Accessor for a JSON path in a variant column. Reading an incompatible type returns null."""

    column: Column | str
    path: str = "$"

    def __getitem__(self, key: str | int) -> "Json":
        suffix = f"[{key}]" if isinstance(key, int) else f".{key}"
        return Json(self.column, self.path + suffix)

    def read(self, sql_type: str) -> Column:
        """Cast the value to `sql_type`. Parts that cannot be cast become null."""
        return F.try_variant_get(self.column, self.path, sql_type)

    def text(self) -> Column:
        """Return strings unquoted and any other value as JSON text."""
        return self.read("string")

    def string(self) -> Column:
        """Return the value if it is a JSON string, else null. Only strings cast to binary."""
        return self.read("binary").cast("string")

    def length(self) -> Column:
        """Return the number of elements, or null if the value is not an array."""
        return F.array_size(self.read("array<struct<>>"))

    def field_count(self) -> Column:
        """Return the number of fields, or null if the value is not an object."""
        return F.array_size(F.map_keys(self.read("map<string, struct<>>")))

    def exists(self) -> Column:
        """Check whether the path exists, even if its value is JSON null."""
        return self.read("variant").isNotNull()

    def is_object(self) -> Column:
        return self.read("struct<>").isNotNull()

    def is_list(self) -> Column:
        return self.length().isNotNull()

    def one_or_many(self, element_type: str) -> Column:
        """Read the value as an array, wrapping a non-array value in a single-element array."""
        return F.coalesce(
            self.read(f"array<{element_type}>"), F.array(self.read(element_type))
        )


DOCUMENT = Json("document")[0]


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make Spark keep the last value of a duplicate JSON key instead of rejecting the document.

    This option is only available as a session config, so it stays set for the rest of the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_document(df: DataFrame, json_column: str) -> DataFrame:
    """Parse a JSON column for access through `DOCUMENT`. Malformed JSON is null at every path.

    Spark's parser ignores trailing content, so the text is wrapped in an array with a sentinel
    and accepted only if the sentinel is the second element. Passing the result through a generator
    (`explode`) stops the optimizer from repeating the parse in every filter that references it.
    """
    allow_duplicate_json_keys(df.sparkSession)
    wrapped_document = F.try_parse_json(
        F.concat(F.lit("["), json_column, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_fully_parsed = Json("document")[1].text() == _END_SENTINEL
    parsed_df = df.withColumn("document", F.explode(F.array(wrapped_document)))
    return parsed_df.withColumn("document", F.when(is_fully_parsed, F.col("document")))


def struct_ddl(fields: Iterable[str], field_type: str = "string") -> str:
    """Build the DDL string for a struct whose fields all have the same type."""
    return f"struct<{', '.join(f'`{name}`: {field_type}' for name in fields)}>"


def compact_json(text: Column | str) -> Column:
    """Minify a valid JSON object or array, preserving key and element order."""
    return F.get_json_object(text, "$")


def unescape_supplementary_chars(json_text: Column) -> Column:
    """Unescape characters above U+FFFF, the only ones that `compact_json` leaves escaped.

    A round trip through variant does this but is ten times slower, so only affected rows use it.
    """
    reserialized = F.when(
        json_text.contains("\\uD"), F.to_json(F.try_parse_json(json_text))
    )
    return F.coalesce(reserialized, json_text)
