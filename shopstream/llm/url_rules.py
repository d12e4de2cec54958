"""URL allow and block lists: a blocked Bloom filter before an exact join.

A rule names a host and the beginning of a path. The places in the list that
could cover a URL are its host and parent domains, each with the path cut to the
lengths that rules have. A Bloom filter, whose bits for one key all lie in one
64-bit block, drops nearly all of them; the rest meet the list in an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks of 64 bits in the filter: 128 KB with any list. Larger lists only pass more keys on.
BLOCKS = 1 << 14
HASHES = 4
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _LETTERS, _LETTERS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _bits(key: Column) -> Column:
    """The key's bits within its block."""
    hashed = F.xxhash64(key, F.lit("bits"))
    bits = F.lit(0).cast("bigint")
    for i in range(HASHES):
        place = F.shiftrightunsigned(hashed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def judge(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule covers its host and all
    subdomains where the path begins with the rule's; the longest rule wins, of
    equally long ones the one with the longer host, then a block. ``rule`` is its host
    and path, null where none fits; then the verdict is ``otherwise``. A null url, or
    one without ``://``, has an empty host and path. All rows and columns stay; a column
    that already has one of the four names is replaced.
    """
    others = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    listed = rules.where("host is not null and host <> '' and verdict is not null").select(
        F.translate("host", _LETTERS, _LETTERS.lower()).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict"
    )
    listed = listed.groupBy(F.concat("rule_host", "rule_path").alias("rule"), "rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
    lengths = listed.select(F.array_sort(F.collect_set(F.length("rule_path"))).alias("lengths"))
    key = F.concat("rule_host", F.lit("\n"), "rule_path")
    blocks = listed.groupBy(_block(key).alias("block")).agg(F.bit_or(_bits(key)).alias("bits"))
    filled = blocks.select(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("filled"))
    bloom = filled.select(F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda i: F.coalesce(F.try_element_at("filled", i), F.lit(0).cast("bigint"))).alias("bloom"))

    judged = urls.select(*others).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    # Distinct hosts and paths are judged once, however many rows share them.
    places = judged.select("host", "path").where("host <> ''").distinct()
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    keys = places.select("host", "path", F.explode(domains).alias("rule_host"))
    keys = keys.select("*", F.explode(lengths.scalar()).alias("cut")).where(F.col("cut") <= F.length("path"))
    keys = keys.select("host", "path", "rule_host", F.expr("substring(path, 1, cut)").alias("rule_path"))
    block = F.element_at(bloom.scalar(), _block(key) + 1)
    possible = keys.where(block.bitwiseAND(_bits(key)) == _bits(key))
    best = F.struct(F.length("rule"), F.length("rule_host"), "verdict", "rule")
    fits = possible.join(listed, ["rule_host", "rule_path"]).groupBy("host", "path").agg(F.max(best).alias("best"))
    fits = fits.select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    return judged.join(fits, ["host", "path"], "left").select(*others, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
