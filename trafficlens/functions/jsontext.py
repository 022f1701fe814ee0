"""Strict JSON parsing of free text, inside the JVM.

Stored answers hold one JSON object, often wrapped in prose or code fences.
The candidate is the text from its first `{` to its last `}`. It parses only if
it is exactly one strict JSON object: double quotes, nothing after it.

Spark's JSON parser stops after the first complete top-level value and ignores
what follows, so the candidate is parsed inside a wrapper object
`{"_": <candidate>, "_end": 0}`. Inside an object, a stray `]` after the
candidate is a syntax error, and a `}` that closes the wrapper early drops
`_end`; requiring `_end` and exactly two wrapper keys rejects both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def object_candidate(text: Column) -> Column:
    """The text from the first `{` to the last `}`, or NULL when there is none."""
    return F.nullif(F.regexp_extract(text, r"(?s)[{].*[}]", 0), F.lit(""))


def parse_strict_object(text: Column) -> Column:
    """VARIANT of the one JSON object in the text, or NULL when it does not parse strictly."""
    candidate = object_candidate(text)
    wrapped = F.try_parse_json(F.concat(F.lit('{"_": '), candidate, F.lit(', "_end": 0}')))
    keys = F.try_variant_get(wrapped, "$", "map<string,variant>")
    body = F.try_variant_get(wrapped, "$._", "variant")
    ok = (
        wrapped.isNotNull()
        & (F.size(keys) == 2)
        & F.try_variant_get(wrapped, "$._end", "int").eqNullSafe(F.lit(0))
        & F.schema_of_variant(body).startswith("OBJECT")
    )
    return F.when(ok, body)


def kind(value: Column) -> Column:
    """The JSON kind of a VARIANT: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID (null), ..."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin(list(NUMERIC_TYPES)) | k.startswith("DECIMAL")


def field(value: Column, name: str) -> Column:
    """A field of a JSON object as VARIANT; NULL when absent (JSON null stays a VARIANT null)."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def text_field(value: Column, name: str) -> Column:
    """A field as text when it is a JSON string, else NULL."""
    f = field(value, name)
    return F.when(kind(f) == "STRING", F.try_variant_get(f, "$", "string"))


def list_field(value: Column, name: str) -> Column:
    """A field as ARRAY<VARIANT> when it is a JSON list, else NULL."""
    f = field(value, name)
    return F.when(kind(f).startswith("ARRAY"), F.try_variant_get(f, "$", "array<variant>"))


def object_keys(value: Column) -> Column:
    """The keys of a JSON object, or NULL for any other kind."""
    return F.when(kind(value).startswith("OBJECT"), F.map_keys(F.try_variant_get(value, "$", "map<string,variant>")))
