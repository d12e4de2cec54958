"""Sale detail, search and sales breakdowns over the shop's order star schema.

A sale line is an ``order_detail`` row whose order exists in ``order_info``;
its day ``dt`` is the UTC date of the order's ``create_time``. Searching a day
becomes a ``create_time`` range on ``order_info``, which Spark pushes into the
Parquet scan, so a day's search joins only that day's orders.

Joins carry no broadcast hints: the product and province lists are small and
fall under Spark's broadcast threshold by their measured size, while users and
orders grow with the business and are shuffled (adaptive execution splits a
user or product that holds many lines).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.config import parse_date
from shopstream.functions.text import contains_all_words
from shopstream.functions.time import full_years, utc_date
from shopstream.schemas import SALE_DETAIL_COLUMNS

# Share chart labels as the dashboard shows them: age bands (under 20, 20 to
# 30, over 30), genders (male, female) and "unknown".
AGE_BANDS = ["20岁以下", "20-30岁", "30岁以上"]
GENDERS = [("M", "男"), ("F", "女")]
UNKNOWN = "未知"


def _day_bounds(date: str) -> tuple[_dt.datetime, _dt.datetime]:
    day = parse_date(date)
    start = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)
    return start, start + _dt.timedelta(days=1)


def orders_in_range(orders: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Orders whose UTC ``create_time`` date lies in ``[first, last]`` (inclusive, either open)."""
    cond = F.lit(True)
    if first:
        cond = cond & (F.col("create_time") >= F.lit(_day_bounds(first)[0]))
    if last:
        cond = cond & (F.col("create_time") < F.lit(_day_bounds(last)[1]))
    return orders.where(cond)


def sale_lines(detail: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines joined to their order (inner: lines of unknown orders are dropped)."""
    heads = orders.select(
        F.col("id").alias("order_id"), "user_id", "province_id", F.col("create_time").alias("order_time")
    )
    lines = detail.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name", "order_price", "sku_num"
    )
    joined = lines.join(heads, on="order_id", how="inner")
    return joined.withColumn("dt", utc_date(F.col("order_time")))


def line_amount() -> Column:
    """Line amount ``order_price * sku_num`` as DECIMAL(18,2)."""
    return (F.col("order_price") * F.col("sku_num")).cast("decimal(18,2)")


def with_buyer(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Adds the buyer's gender, level and age in whole years at ``dt`` (left join)."""
    buyers = users.select(
        F.col("id").alias("user_id"), F.col("gender").alias("user_gender"), "birthday", "user_level"
    )
    joined = lines.join(buyers, on="user_id", how="left")
    return joined.withColumn("user_age", full_years(F.col("birthday"), F.col("dt")))


def sale_detail(lines: DataFrame, users: DataFrame, skus: DataFrame, provinces: DataFrame) -> DataFrame:
    """One wide row per sale line with buyer, product and province attributes."""
    products = skus.select(F.col("id").alias("sku_id"), F.col("price").alias("sku_price"), F.col("tm_id").alias("sku_tm_id"))
    regions = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province"))
    wide = (
        with_buyer(lines, users)
        .join(products, on="sku_id", how="left")
        .join(regions, on="province_id", how="left")
        .withColumn("order_amount", line_amount())
    )
    return wide.select(*SALE_DETAIL_COLUMNS)


def search_hits(lines: DataFrame, date: str, keyword: str | None) -> DataFrame:
    """A day's sale lines whose product name holds every keyword word (case-insensitive)."""
    day = parse_date(date)
    return lines.where((F.col("dt") == F.lit(day)) & contains_all_words(F.col("sku_name"), keyword))


PAGE_COLUMNS = [
    "position", "order_detail_id", "order_id", "user_id", "sku_id", "sku_name", "user_gender",
    "user_age", "user_level", "sku_price", "sku_tm_id", "dt", "total_hits",
]


def page(hits: DataFrame, offset: int = 0, size: int = 20) -> DataFrame:
    """Rows ``offset < position <= offset + size`` of the hits in ``order_detail_id`` order.

    Spark plans the ordered offset-limit as a bounded top-k per partition
    (``TakeOrderedAndProject``), so no global sort runs; ``total_hits`` is a
    scalar subquery over all hits. Positions are numbered on the page itself,
    which holds at most ``size`` rows.
    """
    if offset < 0 or size < 0:
        raise ValueError("offset and size must be non-negative")
    total = hits.agg(F.count(F.lit(1))).scalar()
    rows = hits.orderBy("order_detail_id").offset(offset).limit(size)
    numbered = rows.withColumn(
        "position", (F.lit(offset) + F.row_number().over(Window.orderBy("order_detail_id"))).cast("bigint")
    )
    return numbered.withColumn("total_hits", total).select(*PAGE_COLUMNS)


def _age_band() -> Column:
    age = F.col("user_age")
    return (
        F.when(age.isNull(), F.lit(UNKNOWN))
        .when(age < 20, F.lit(AGE_BANDS[0]))
        .when(age <= 30, F.lit(AGE_BANDS[1]))
        .otherwise(F.lit(AGE_BANDS[2]))
    )


def _gender_name() -> Column:
    g = F.col("user_gender")
    out = F.when(g == GENDERS[0][0], F.lit(GENDERS[0][1]))
    for code, name in GENDERS[1:]:
        out = out.when(g == code, F.lit(name))
    return out.otherwise(F.lit(UNKNOWN))


def share_stats(hits: DataFrame) -> DataFrame:
    """Hits by age band and by gender, with percentages, from one aggregation.

    Rows ``(stat, name, value, share)``: the three age bands and two genders
    always appear (0 when empty); ``unknown`` rows only when nonzero. ``share``
    is ``100 * value / hits``, null without hits.
    """
    band, gender = _age_band(), _gender_name()
    labels = [("age", b, band) for b in [*AGE_BANDS, UNKNOWN]] + [
        ("gender", g, gender) for g in [n for _, n in GENDERS] + [UNKNOWN]
    ]
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count(F.when(col == F.lit(name), 1)).alias(f"_c{i}") for i, (_, name, col) in enumerate(labels)
    ]
    counts = hits.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(stat).alias("stat"), F.lit(name).alias("name"), F.col(f"_c{i}").alias("value"))
            for i, (stat, name, _) in enumerate(labels)
        ]
    )
    rows = counts.select("_total", F.inline(entries))
    rows = rows.where((F.col("name") != UNKNOWN) | (F.col("value") > 0))
    share = F.when(F.col("_total") > 0, F.col("value") * F.lit(100.0) / F.col("_total"))
    return rows.select("stat", "name", F.col("value").cast("bigint"), share.cast("double").alias("share"))


def units_by_province(lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """Units sold per province, every province listed (0 when none).

    Lines are summed per ``province_id`` first, so only one row per province
    meets the province list; unknown or null provinces fall out of the join.
    """
    per_id = lines.groupBy("province_id").agg(F.sum("sku_num").alias("units"))
    listed = provinces.select(F.col("id").alias("province_id"), "name")
    joined = listed.join(per_id, on="province_id", how="left")
    return joined.select("name", F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("value"))


def legend_band(value: Column, low: float, high: float, n: int) -> Column:
    """Equal-width band of ``value``: 0 below ``low``, ``n + 1`` at or above ``high``."""
    if not high > low or n < 1:
        raise ValueError("need high > low and n >= 1")
    inner = F.floor((value - F.lit(low)) * F.lit(n) / F.lit(high - low)) + 1
    return (
        F.when(value < F.lit(low), F.lit(0)).when(value >= F.lit(high), F.lit(n + 1)).otherwise(inner).cast("int")
    )


def units_by_name(detail: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold per product name as written on the line (exact text)."""
    known = detail.join(orders.select(F.col("id").alias("order_id")), on="order_id", how="left_semi")
    return known.groupBy(F.col("sku_name").alias("name")).agg(F.sum("sku_num").cast("bigint").alias("num"))


def user_sku_daily(lines: DataFrame) -> DataFrame:
    """Units, distinct orders and amount per (user, product, day); a null user is its own group."""
    return lines.groupBy("user_id", "sku_id", "dt").agg(
        F.sum("sku_num").cast("bigint").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(line_amount()).cast("decimal(28,2)").alias("order_amount"),
    )


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance.

    An order's basket is its set of products, so pairs grow with the size of single
    orders, never with how often a product sells. They are counted before the shuffle.
    """
    baskets = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("sku_id")).alias("skus"))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    sold = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    firsts = baskets.select("skus", F.posexplode("skus").alias("at", "sku_a"))
    later = F.slice("skus", F.col("at") + 2, F.size("skus"))
    pairs = (
        firsts.select("sku_a", F.explode(later).alias("sku_b"))
        .groupBy("sku_a", "sku_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    counted = pairs.join(sold.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a").join(
        sold.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b"
    )
    # Doubles: the product of two large counts can exceed a BIGINT.
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
