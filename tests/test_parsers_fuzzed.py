"""Fuzz tests comparing the parsers with pure Python on randomly corrupted synthetic text."""

import json
import math
import random

from pyspark.sql import functions as F

from pricelake.functions.documents import (
    DOCUMENT,
    compact_json,
    unescape_supplementary_chars,
    with_parsed_document,
)
from pricelake.functions.numbers import lenient_price, strict_price
from pricelake.schemas import build_schema
from pricelake.sources.parquet import literal_table


def make_corrupted_texts(
    spark, originals: list[str], alphabet: str, count: int = 20_000
):
    """Build a DataFrame of strings with up to three characters inserted, replaced or removed."""
    rng, texts = random.Random(6), set()
    for text in rng.choices(originals, k=count):
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            inserted = rng.choice(["", *alphabet])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        texts.add(text)
    return literal_table(spark, zip(texts), build_schema("body"))


def reference_parse_number(text: str) -> float | None:
    if set(text) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def reference_parse_document(text: str) -> dict | list | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict | list) else None


def test_price_parsing_matches_python(spark):
    texts = make_corrupted_texts(
        spark, ["4,500", "-1.5e30", "7", "inf"], "019,.+-eEdfx_ \t\n\xa0\x85٣"
    )
    parsed = texts.select("body", strict_price("body"), lenient_price("body"))
    for text, strict, lenient in parsed.collect():
        without_commas = text.replace(",", "")
        assert strict == reference_parse_number(without_commas.strip()), repr(text)
        assert lenient == reference_parse_number("".join(without_commas.split())), repr(
            text
        )


def test_json_parsing_and_compaction_match_python(spark):
    originals = [
        '{"a": [2.5, null], "nested": {"b": "배추\\n"}}',
        '["🥬", true]',
        "{}",
        "[]",
    ]
    parsed = with_parsed_document(
        make_corrupted_texts(spark, originals, "{}[],:\"'\\/# \n\t01.-x"), "body"
    )
    is_document = DOCUMENT.is_object() | DOCUMENT.is_list()
    compact_col = F.when(
        is_document, unescape_supplementary_chars(compact_json("body"))
    )
    for text, compact in parsed.select("body", compact_col).collect():
        assert (compact and json.loads(compact)) == reference_parse_document(
            text
        ), repr(text)
