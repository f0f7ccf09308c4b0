"""Typing JSON text columns and serialising them back.

A column has one type, so malformed text cannot be returned in place of a
list: decoding gives null and keeps the text in ``<col>_raw``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING_LIST = T.ArrayType(T.StringType())
STRING_MAP = T.MapType(T.StringType(), T.StringType())


#: White space around JSON values.
BLANKS = " \t\r\n"


def _is_empty(text: Column) -> Column:
    return text.isNull() | (F.trim(text, F.lit(BLANKS)) == "")


def valid_json(text: Column) -> Column:
    """True if the whole text is one JSON value; false for null.

    Spark's JSON functions stop after the first value.  As the only element of
    a list and the only member of an object, a value followed by anything else
    is noticed.
    """
    return F.coalesce((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
                      & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1), F.lit(False))


def _shaped(text: Column, opener: str) -> Column:
    """Valid JSON whose outermost value opens with ``opener``."""
    return valid_json(text) & F.ltrim(text, F.lit(BLANKS)).startswith(opener)


def _last_values(found: Column) -> Column:
    """The map with each key once; of repeated keys the last value counts."""
    entries = F.map_entries(found)
    later = F.map_keys(found)
    return F.map_from_entries(F.filter(entries, lambda e, i: ~F.array_contains(F.slice(later, i + 2, F.size(later)), e["key"])))


#: From the end of the number before: whatever is no number, strings as a whole, and then a number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _with_number_texts(text: Column) -> Column:
    """JSON text with its numbers as strings, so that they keep their digits: 1.50 would be read as 1.5."""
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def _is_nested(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")


def decode_list(text: Column) -> Column:
    """JSON list text to array<string>; null/empty/blank gives [], malformed null."""
    plain, exact = F.from_json(text, STRING_LIST), F.from_json(_with_number_texts(text), STRING_LIST)
    return (F.when(_is_empty(text), F.array().cast(STRING_LIST))
            .when(_shaped(text, "["), F.transform(exact, lambda v, i: F.when(_is_nested(v), plain[i]).otherwise(v))))


def decode_map(text: Column) -> Column:
    """JSON object text to map<string,string>; null/empty/blank gives {}, malformed null."""
    plain, exact = (_last_values(F.from_json(t, STRING_MAP)) for t in (text, _with_number_texts(text)))
    return (F.when(_is_empty(text), F.create_map().cast(STRING_MAP))
            .when(_shaped(text, "{"), F.transform_values(exact, lambda k, v: F.when(_is_nested(v), plain[k]).otherwise(v))))


def decode_list_lenient(text: Column) -> Column:
    """Like ``decode_list`` but malformed text also gives []."""
    return F.coalesce(decode_list(text), F.array().cast(STRING_LIST))


def decode_columns(df: DataFrame, lists=(), maps=()) -> DataFrame:
    """Decodes list and map columns in place and adds ``<col>_raw`` for each."""
    cols = {}
    for name in lists:
        text = F.col(name)
        cols[name] = decode_list(text)
        cols[f"{name}_raw"] = F.when(~_is_empty(text) & ~_shaped(text, "["), text)
    for name in maps:
        text = F.col(name)
        cols[name] = decode_map(text)
        cols[f"{name}_raw"] = F.when(~_is_empty(text) & ~_shaped(text, "{"), text)
    return df.withColumns(cols)


def encode(value: Column, raw: Column | None = None) -> Column:
    """Compact JSON text of a list or map; null or empty gives null; a value
    that failed to decode exports its raw text unchanged."""
    text = F.when(value.isNotNull() & (F.size(value) > 0), F.to_json(value))
    if raw is not None:
        text = F.when(value.isNull() & raw.isNotNull(), raw).otherwise(text)
    return text


def json_columns_decode(products: DataFrame) -> DataFrame:
    """Types the JSON text columns of products (three lists and one map)."""
    out = decode_columns(products, lists=("features", "applications", "seo_keywords"),
                         maps=("technical_specs",))
    return out.select("id", "features", "features_raw", "applications", "applications_raw",
                      "seo_keywords", "seo_keywords_raw", "technical_specs", "technical_specs_raw")


def json_columns_encode(decoded: DataFrame) -> DataFrame:
    """Serialises the decoded product columns back to JSON text for export."""
    return decoded.select(
        "id",
        *[encode(F.col(c), F.col(f"{c}_raw")).alias(c)
          for c in ("features", "applications", "seo_keywords", "technical_specs")])
