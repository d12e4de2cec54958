"""Secrets in texts: keywords first, patterns only where one stands, checksums last.

One Aho-Corasick automaton finds the keywords of all rules in a single pass over a
text. A rule's pattern is tried only at its own keywords, so texts without any are
never searched by patterns. Keys that carry a checksum are reported only if it fits.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

HEX_DIGITS = 24
_BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BECH32 = b"qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Which powers of the code's generator each overflowing bit folds back into a Bech32 checksum.
_BECH32_FOLDS = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _number(digits: bytes, alphabet: bytes) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def crc_fits(found: re.Match) -> bool:
    """Service tokens end with the CRC-32 of their random part, as six base-62 digits."""
    return _number(found[2], _BASE62) == zlib.crc32(found[1])


def double_hash_fits(found: re.Match) -> bool:
    """Extended wallet keys end with the first four bytes of a double SHA-256."""
    value = _number(found[0], _BASE58)
    if value >= 1 << (82 * 8):
        return False
    data = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def bech32_fits(found: re.Match) -> bool:
    """File encryption keys end with a Bech32 checksum over their prefix and data."""
    prefix, _, data = found[0].lower().rpartition(b"1")
    check = 1
    for value in [*(c >> 5 for c in prefix), 0, *(c & 31 for c in prefix), *(_BECH32.index(c) for c in data)]:
        top, check = check >> 25, (check & 0x1FFFFFF) << 5 ^ value
        for bit, fold in enumerate(_BECH32_FOLDS):
            if top >> bit & 1:
                check ^= fold
    return check == 1


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` is tried where one of ``keywords`` (lower case) begins.

    No keyword may lie inside another one of its rule. ``holds`` judges a match; one that
    fails is dropped, and the search goes on behind it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: bytes
    holds: Callable[[re.Match], bool]


RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[1]) >= 6,
    ),
    Rule("access", ("akia",), rb"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    # In the text's outline every such digit is a zero, so that a long run of them is a keyword too.
    Rule("hex", ("0" * HEX_DIGITS,), rb"[0-9a-f]+", lambda m: len(m[0]) >= HEX_DIGITS),
    Rule("service", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])", crc_fits),
    Rule("wallet", ("xprv",), rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])", double_hash_fits),
    Rule("file_key", ("age-secret-key-1",), rb"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}(?![A-Za-z0-9])", bech32_fits),
)
KINDS = tuple(rule.kind for rule in RULES)
# Kinds that a pattern alone defines; the others also need a checksum.
PATTERN_KINDS = KINDS[:3]

_OUTLINE = bytes(48 if c in b"0123456789abcdef" else 32 for c in range(256))


class Scanner:
    """Finds the secrets of one text at a time."""

    def __init__(self) -> None:
        self.patterns = [re.compile(rule.pattern) for rule in RULES]
        self.words, self.outlines = ahocorasick.Automaton(), ahocorasick.Automaton()
        for i, rule in enumerate(RULES):
            for word in rule.keywords:
                (self.outlines if rule.kind == "hex" else self.words).add_word(word, (i, len(word)))
        self.words.make_automaton()
        self.outlines.make_automaton()

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """``(start, rule, end)`` in bytes, in that order; spans of one rule never overlap."""
        # Bytes as Latin-1 keep their places, and only A-Z change their case.
        found, reached = [], [0] * len(RULES)
        for hits in (self.words.iter(text.lower().decode("latin-1")), self.outlines.iter_long(text.translate(_OUTLINE).decode("latin-1"))):
            for last, (i, size) in hits:
                start = last + 1 - size
                if start >= reached[i] and (match := self.patterns[i].match(text, start)):
                    reached[i] = match.end()
                    if RULES[i].holds(match):
                        found.append((start, i, match.end()))
        return sorted(found)


def _characters(text: bytes, places: np.ndarray) -> np.ndarray:
    """How many characters stand before each byte place."""
    if text.isascii():
        return places
    first = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    order = np.unique(places)
    counts = np.add.reduceat(np.r_[first, False], np.r_[0, order])[:-1] if len(order) else order
    counts[np.diff(np.r_[0, order]) == 0] = 0
    return np.cumsum(counts)[np.searchsorted(order, places)]


def tag_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: spans of ``kind``, ``start`` and ``end`` (exclusive, in characters) of ``text``.

    All rows, repeated ones too, and all other columns stay, but a column that is already
    called ``secrets`` is replaced. Spans are ordered by start, then by kind as in ``KINDS``;
    those of different kinds may overlap. A null or empty text has none; an empty table stays
    empty. Texts are searched whole and one by one.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    kept = docs.select([docs[f"`{name}`"] for name in docs.columns if name.lower() != "secrets"])
    schema = T.StructType([*kept.schema.fields, T.StructField("secrets", T.ArrayType(span))])
    at = next(i for i, name in enumerate(kept.columns) if name.lower() == "text")
    arrow_type = to_arrow_type(schema["secrets"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            sizes, kinds, places = [0], [], []
            for text in batch.column(at).cast(pa.large_binary()):
                spans = scanner.spans(text.as_py()) if text.is_valid else []
                if spans:
                    places.append(_characters(text.as_py(), np.array([(start, end) for start, _, end in spans], np.int64)))
                kinds += [KINDS[i] for _, i, _ in spans]
                sizes.append(len(kinds))
            starts, ends = np.concatenate([np.zeros((0, 2), np.int64), *places]).astype(np.int32).T
            rows = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts), pa.array(ends)], fields=list(arrow_type.value_type))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), rows, type=arrow_type)], [*batch.schema.names, "secrets"])

    return kept.mapInArrow(run, schema)
