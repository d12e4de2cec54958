"""Strictly typed reads of JSON text, done JVM-side with Spark's VARIANT type.

``from_json`` with a struct schema turns a JSON number into a string column and
reads ``"5"`` as nothing useful, so it cannot tell a string ``mid`` from a
numeric one. Parsing once into a VARIANT keeps each value's JSON type, so the
checks below ("a non-empty JSON string", "a JSON integer") are exact.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON object starts with "{" after optional JSON whitespace.
_OBJECT_START = r"^[ \t\r\n]*\{"


def _path(key: str) -> str:
    return "$." + key


# Closes the array that a text is parsed in; random, so that no text can hold it.
_END = uuid.uuid4().hex


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is one valid JSON object and nothing else, else null.

    Empty strings, truncated text, ``null``, arrays, scalars, several values and
    objects followed by other text all give null. Of a repeated key the last value
    counts; the table readers set ``spark.sql.variant.allowDuplicateKeys`` for that.
    The parser ignores what follows the first value, so the text is read as the first
    element of an array whose second one has to be found as well.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    # The one-element array lets both elements be read from a single parse.
    whole = F.filter(F.array(both), lambda v: F.try_variant_get(v, "$[1]", "string") == _END)
    return F.when(text.rlike(_OBJECT_START), F.get(F.transform(whole, lambda v: F.variant_get(v, "$[0]", "variant")), F.lit(0)))


def json_kind(obj: Column, key: str) -> Column:
    """The JSON type of ``obj[key]``: STRING, BIGINT, DOUBLE, DECIMAL(..), VOID, OBJECT<..>, ..."""
    return F.schema_of_variant(F.variant_get(obj, _path(key), "variant"))


def json_string(obj: Column, key: str) -> Column:
    """``obj[key]`` when it is a JSON string, else null (absent, null, number, ...)."""
    return F.when(json_kind(obj, key) == "STRING", F.variant_get(obj, _path(key), "string"))


def json_integer(obj: Column, key: str, sql_type: str = "bigint") -> Column:
    """``obj[key]`` when it is a JSON integer that fits ``sql_type``, else null.

    A quoted number or a decimal such as ``1.5`` is not an integer.
    """
    return F.when(
        json_kind(obj, key) == "BIGINT",
        F.try_variant_get(obj, _path(key), sql_type),
    )


def set_key(obj: Column, key: str, value: Column) -> Column:
    """JSON text of the parsed object with ``key`` set to ``value`` (replacing any old one).

    Other keys keep their JSON values, types and nesting; ``value`` is written
    with its own SQL type (a BIGINT becomes a JSON integer).
    """
    entries = obj.cast("map<string,variant>")
    kept = F.map_filter(entries, lambda k, _v: k != F.lit(key))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit(key), value.cast("variant"))))
