"""Personal data in texts, found by labelers whose reliability is learnt.

Patterns propose spans. Four labelers vote on each: the strict format, its
details (checksums, ranges), a gazetteer (domains, calling codes, card issuers)
and the words before it. Expectation-maximisation estimates from the votes alone
how far each labeler can be trusted, and its verdicts train a small classifier
that decides on the spans the strict format does not settle. Everything that
touches texts is a Spark expression; only counts of vote patterns, at most a few
hundred, are fitted outside.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("format", "detail", "gazetteer", "context")
# Spans outside the strict formats are reported from this probability on.
CERTAIN = 0.9
CONTEXT_CHARS = 30
# Matches of a text that are placed together.
RUN = 256

_LOCAL, _LABEL = "A-Za-z0-9._%+-", "A-Za-z0-9-"
# The strict formats; possessive repeats keep long odd words from being read again and again.
_STRICT = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[{_LABEL}]++(?:\.[{_LABEL}]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Whole runs of digits; those of fewer than 13 are no cards and need no closer look.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Other ways to write them: "name [at] host [dot] org", "(555) 010-0000".
_LOOSE = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]{{1,64}}+ ?[\[(]at[\])] ?[{_LABEL}]++(?: ?(?:\.|[\[(]dot[\])]) ?[{_LABEL}]++)++",
    "phone": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
# What a text must hold before its spans of a kind, strict or loose, are looked for.
_SIGNS = {
    ("email", True): "@",
    ("ip", True): r"[0-9]\.[0-9]",
    ("card", True): "[0-9]",
    ("phone", True): r"\+[0-9]",
    ("email", False): r"[\[(]at[\])]",
    ("phone", False): "[0-9]{3}[ .-][0-9]{4}",
}
_TOP_DOMAINS = ["com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "eu", "us", "ca", "ch", "at", "nl", "pl", "jp", "cn", "in", "br", "au"]
_CALLING_CODES = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
_PERSONAL_WORDS = r"(?i)(e-?mail|mail|contact|write to|phone|call|tel|fax|mobile|card|visa|credit|address|\bip\b|host)[^\n]*$"
_OTHER_WORDS = r"(?i)(version|license|licence|token|order|invoice|isbn|serial|build|release|part no)[^\n]*$"

_SPAN = "struct<kind:string,start:int,end:int,strict:boolean,votes:array<int>>"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once: the element of a one-element array."""
    return F.transform(F.array(value), use)[0]


def _covered(spans: Column) -> Column:
    """For each kind the text as bytes: 1 inside its strict spans, 0 before and between them.

    Any part of it is looked up in constant time, however many spans a text has.
    """
    covers = []
    for kind in KINDS:
        own = F.filter(spans, lambda s: s["strict"] & (s["kind"] == F.lit(kind)))
        covers.append(
            _named(
                own,
                lambda found: F.array_join(
                    F.transform(found, lambda s, i: F.concat(F.repeat(F.lit("0"), s["start"] - F.when(i > 0, found[i - 1]["end"]).otherwise(0)), F.repeat(F.lit("1"), s["end"] - s["start"]))), ""
                ).cast("binary"),
            )
        )
    return F.array(*covers)


def _located(text: Column, pattern: str) -> Column:
    """All matches with their places, and up to CONTEXT_CHARS characters before each.

    What lies between two matches gives their distance.
    Matches are placed in runs of ``RUN``, and the runs one after another, so that arrays
    which grow by one element at a time stay short in any text.
    """
    spans = "array<struct<value:string,before:string,start:int,end:int>>"

    def place(run: Column, at: Column) -> Column:
        return F.aggregate(
            run,
            F.struct(at.alias("at"), F.expr(f"cast(array() as {spans})").alias("found")),
            lambda acc, x: F.struct(
                (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
                F.when(x["value"].isNull(), acc["found"])
                .otherwise(F.concat(acc["found"], F.array(F.struct(x["value"].alias("value"), F.right(F.concat(x["previous"], x["gap"]), F.lit(CONTEXT_CHARS)).alias("before"), (acc["at"] + F.length(x["gap"])).alias("start"), (acc["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end")))))
                .alias("found"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = _named(values, lambda found: F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"), F.concat(F.array(F.lit("")), found).alias("previous")))
    runs = _named(pieces, lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / RUN).cast("int")), lambda i: F.slice(all_, i * RUN + 1, F.lit(RUN))))
    return F.aggregate(
        runs,
        F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{spans}>)").alias("found")),
        lambda acc, run: _named(place(run, acc["at"]), lambda placed: F.struct(placed["at"].alias("at"), F.concat(acc["found"], F.array(placed["found"])).alias("found"))),
        lambda acc: F.flatten(acc["found"]),
    )


def _vote(yes: Column, no: Column | None = None) -> Column:
    """1 for, -1 against, 0 no opinion."""
    against = ~F.coalesce(yes, F.lit(False)) if no is None else no
    return F.when(yes, 1).when(against, -1).otherwise(0)


def _in_format(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.coalesce(F.call_function("luhn_check", digits), F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _votes(kind: str, value: Column, before: Column, strict: bool) -> tuple[Column, Column]:
    """Whether the strict format holds, and the votes of all labelers."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    holds = _in_format(kind, value) if strict else F.lit(False)
    if kind == "email":
        top = F.lower(F.regexp_extract(value, r"([A-Za-z0-9-]+)$", 1))
        detail, gazetteer = _vote(top.rlike("^[a-z]{2,}$")), _vote(top.isin(_TOP_DOMAINS), F.lit(False))
    elif kind == "ip":
        detail = _vote(~value.rlike(r"(^|\.)0[0-9]") & value.rlike(r"^([1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\."))
        gazetteer = _vote(F.lit(False), value.rlike(r"^(0|10|127|192\.168)\."))
    elif kind == "card":
        detail, gazetteer = _vote(F.coalesce(F.call_function("luhn_check", digits), F.lit(False))), _vote(digits.rlike("^(4|5[1-5]|2[2-7]|3[47]|6)"))
    else:
        detail = _vote(F.length(digits).between(10, 13))
        gazetteer = _vote(value.rlike(_CALLING_CODES), F.lit(False))
    context = _vote(before.rlike(_PERSONAL_WORDS), before.rlike(_OTHER_WORDS))
    return holds, F.array(_vote(holds) if strict else F.lit(0), detail, gazetteer, context)


def _candidates(text: Column) -> Column:
    """Every proposed span, strict ones first by kind and place, with its votes."""

    def judged(kind: str, strict: bool) -> Callable[[Column], Column]:
        def span(found: Column) -> Column:
            holds, votes = _votes(kind, found["value"], found["before"], strict)
            return F.struct(F.lit(kind).alias("kind"), found["start"].alias("start"), found["end"].alias("end"), holds.alias("strict"), votes.alias("votes"))

        return span

    arrays = []
    for (kind, strict), sign in _SIGNS.items():
        found = _located(text, (_STRICT if strict else _LOOSE)[kind])
        arrays.append(F.when(text.rlike(sign), F.transform(found, judged(kind, strict))).otherwise(F.expr(f"cast(array() as array<{_SPAN}>)")))
    return F.concat(*arrays)


@dataclass(frozen=True)
class SpanModel:
    """Weights of the span classifier: a constant per kind, one per labeler's vote."""

    kinds: dict[str, float]
    votes: tuple[float, ...]
    reliability: tuple[float, ...]

    def probability(self, kind: Column, votes: Column) -> Column:
        strength = F.lit(0.0)
        for name, weight in self.kinds.items():
            strength = strength + F.when(kind == name, weight).otherwise(0.0)
        for i, weight in enumerate(self.votes):
            strength = strength + votes[i] * weight
        return 1 / (1 + F.exp(-strength))


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def fit_span_model(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> SpanModel:
    """Fit labelers' reliabilities and the classifier from ``(kind, votes, count)``."""
    right, share = [0.8] * len(LABELERS), 0.5
    belief = [0.5] * len(patterns)
    for _ in range(rounds):
        for i, (_, votes, _) in enumerate(patterns):
            odds = math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(votes, right, strict=True))
            belief[i] = _logistic(odds)
        # One imagined right and wrong vote each keep rare labelers from extremes.
        for j in range(len(right)):
            agreed = sum(n * (b if votes[j] > 0 else 1 - b) for (_, votes, n), b in zip(patterns, belief, strict=True) if votes[j])
            right[j] = min(0.99, max(0.5, (1 + agreed) / (2 + sum(n for _, votes, n in patterns if votes[j]))))
        share = min(0.95, max(0.05, sum(n * b for (_, _, n), b in zip(patterns, belief, strict=True)) / max(1, sum(n for *_, n in patterns))))
    weights = [0.0] * (len(KINDS) + len(LABELERS))
    total = max(1, sum(n for *_, n in patterns))
    for _ in range(400):
        slope = [-0.001 * w for w in weights]
        for (kind, votes, n), b in zip(patterns, belief, strict=True):
            row = [float(kind == k) for k in KINDS] + list(votes)
            miss = (b - _logistic(sum(w * x for w, x in zip(weights, row, strict=True)))) * n / total
            slope = [s + miss * x for s, x in zip(slope, row, strict=True)]
        weights = [w + s for w, s in zip(weights, slope, strict=True)]
    return SpanModel(dict(zip(KINDS, weights, strict=False)), tuple(weights[len(KINDS) :]), tuple(right))


def learn_span_model(docs: DataFrame) -> SpanModel:
    """Fit the model on the votes over all texts; without any span it trusts no loose one."""
    text = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spans = text.select(F.explode(_candidates(F.col("text"))).alias("span"))
    counts = spans.groupBy("span.kind", "span.votes").count().collect()  # at most 4 * 3**4 rows
    return fit_span_model(sorted((r["kind"], tuple(r["votes"]), r["count"]) for r in counts))


def tag_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add ``personal``: spans of ``kind``, ``start``, ``end`` (exclusive, in characters), ``strict`` and ``probability``.

    ``docs`` needs ``text``; all rows and other columns stay, but a column that is
    already called ``personal`` is replaced. Spans in a strict format always stay, also
    where kinds overlap; others are kept from probability ``CERTAIN`` on, where no strict
    span touches them. They are ordered by kind as in ``KINDS``, then by place. A null or
    empty text has none.
    """
    model = model or learn_span_model(docs)
    rows = docs.select(F.struct("*").alias("row"), _candidates(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("spans"))
    known = _named(
        _covered(F.col("spans")),
        lambda covered: F.filter(
            "spans",
            lambda s: s["strict"]
            | ((model.probability(s["kind"], s["votes"]) >= CERTAIN) & (s["votes"][0] == 0) & ~F.exists(covered, lambda c: F.contains(F.substring(c, s["start"] + 1, s["end"] - s["start"]), F.lit(b"1")))),
        ),
    )
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    listed = F.array_sort(F.transform(known, lambda s: F.struct(order[s["kind"]].alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["strict"].alias("strict"), model.probability(s["kind"], s["votes"]).alias("probability"))))
    personal = F.transform(listed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict"), s["probability"].alias("probability")))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "personal"]
    return rows.select(*kept, personal.alias("personal"))


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace every span of personal data in ``text`` by its kind in angle brackets; all else stays."""
    tagged = tag_personal_data(docs, model)
    # Overlapping spans become one, named after the first.
    spans = F.aggregate(
        F.array_sort(F.transform("personal", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        F.expr("named_struct('at', 0, 'out', '')"),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]), F.lit("<"), s["kind"], F.lit(">"))).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))),
    )
    return tagged.withColumn("text", F.when(F.size("personal") > 0, spans).otherwise(F.col("text"))).select(*[c for c in docs.columns if c.lower() != "personal"])
