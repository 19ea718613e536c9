"""Tests on recorded search-service answers, built on the VARIANT type.

A usable answer is a JSON object holding ``__main__.result.hits.hits``, an
array of hits, each with a string ``_source.title`` and a numeric ``_score``.
Parsing happens once per body in the JVM; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HITS_PATH = "$.__main__.result.hits.hits"

# Outcomes of a recorded call, in the order they are tested.
HTTP_ERROR = "http_error"
INVALID_JSON = "invalid_json"
MISSING_KEYS = "missing_keys"
NO_RESULTS = "no_results"
MALFORMED_HIT = "malformed_hit"
OK = "ok"

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Catalyst inlines column aliases into every expression that uses them
    (and into pushed-down filters), which would parse a body once per use; a
    lambda variable is bound once.
    """
    return F.transform(F.array(value), body)[0]


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Columns that parse JSON accept objects with a repeated key, which is valid
    JSON, if they are added to a DataFrame inside this block."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def parse_body(body: Column) -> Column:
    """VARIANT of the body, NULL when it is not exactly one valid JSON value.

    The parser ignores what follows the first value, so the body is parsed as
    the first of two elements of a list; the other is a digest of the body, and
    it is in its place only if the body is one value.
    """
    digest = F.md5(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')))
    return let(pair, lambda p: F.when(F.try_variant_get(p, "$[1]", "string") == digest, F.try_variant_get(p, "$[0]", "variant")))


def hits_value(parsed: Column) -> Column:
    """The VARIANT at the hit path; SQL NULL when the path is absent or
    crosses a non-object, a VARIANT null when the value is JSON null."""
    return F.try_variant_get(parsed, HITS_PATH, "variant")


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_array(v: Column) -> Column:
    return as_variant_array(v).isNotNull()


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def as_variant_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def is_json_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == F.lit("STRING"), F.lit(False))


def is_json_number(v: Column) -> Column:
    t = variant_type(v)
    return F.coalesce(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def hit_title(hit: Column) -> Column:
    return F.try_variant_get(hit, "$._source.title", "variant")


def hit_score(hit: Column) -> Column:
    return F.try_variant_get(hit, "$._score", "variant")


def is_well_formed_hit(hit: Column) -> Column:
    return is_json_string(hit_title(hit)) & is_json_number(hit_score(hit))


def title_text(hit: Column) -> Column:
    """The hit's title when it is a JSON string, else NULL."""
    return let(hit_title(hit), lambda t: F.when(is_json_string(t), F.try_variant_get(t, "$", "string")))


def score_value(hit: Column) -> Column:
    """The hit's score as a double when it is a JSON number, else NULL."""
    return let(hit_score(hit), lambda s: F.when(is_json_number(s), F.try_variant_get(s, "$", "double")))


def json_string_text(text: Column) -> Column:
    """The text that a JSON string literal stands for, NULL for any other text."""
    return let(parse_body(text), lambda v: F.when(is_json_string(v), F.try_variant_get(v, "$", "string")))


def decode_json_string(text: Column) -> Column:
    """Decode a JSON string literal ('"A \\"b\\".jpg"' -> 'A "b".jpg').

    Text that is not a JSON string literal is returned unchanged.
    """
    return F.coalesce(json_string_text(text), text)
