"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def extract_first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a group of the first regex match, or null (not an empty string) if there is none.

    Avoids `regexp_substr`, which evaluates the regex twice inside a filter or conditional.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_to_blank(text: Column | str) -> Column:
    """Replace nulls with an empty string."""
    return F.coalesce(text, F.lit(""))


def pad_code(code: Column | str, width: int = 2) -> Column:
    """Left-pad a code with zeros to `width`. Unlike plain `lpad`, this never truncates."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), "0")
