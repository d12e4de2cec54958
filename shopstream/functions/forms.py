"""Form-encoded request bodies (``application/x-www-form-urlencoded``)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"
# A "%" not followed by two hexadecimal digits.
_LOOSE_ESCAPE = "%(?![0-9A-Fa-f]{2})"


def _field_pattern(name: str) -> str:
    # Fields are separated by "&"; the first field whose raw name is exactly
    # `name` wins. A field without "=" has an empty value.
    return r"(?:^|&)" + re.escape(name) + r"(?:=([^&]*))?(?:&|$)"


def has_field(body: Column, name: str) -> Column:
    """True when the body holds a field called exactly ``name``."""
    return F.coalesce(body.rlike(_field_pattern(name)), F.lit(False))


def raw_field(body: Column, name: str) -> Column:
    """The still-encoded value of the first field called ``name``, or null."""
    return F.when(has_field(body, name), F.regexp_extract(body, _field_pattern(name), 1))


def _count(text: Column, needle: str) -> Column:
    return F.size(F.split(text, needle, -1)) - 1


def decode_form_value(raw: Column) -> Column:
    """Decode a form value: ``+`` is a space and ``%XX`` a byte; bytes must be UTF-8.

    Returns null for a bad escape (``%`` not followed by two hex digits) or for
    bytes that are not valid UTF-8. Spark's decoder replaces each malformed
    UTF-8 sequence with U+FFFD, so a decoded text holding more U+FFFD than the
    raw text can explain (literal U+FFFD or an encoded ``%EF%BF%BD``) had
    invalid bytes.
    """
    decoded = F.try_url_decode(raw)
    explained = _count(raw, REPLACEMENT_CHAR) + _count(F.lower(raw), "%ef%bf%bd")
    valid = ~decoded.contains(REPLACEMENT_CHAR) | (_count(decoded, REPLACEMENT_CHAR) <= explained)
    # the decoder also accepts a sign after "%" ("%+1"); escapes need two hex digits
    strict = ~raw.rlike(_LOOSE_ESCAPE)
    return F.when(decoded.isNotNull() & strict & valid, decoded)
