"""Jobs over the shop's order tables: sale detail, the search endpoint and sales maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import DEFAULT_SALE_DATE, new_run_dir
from shopstream.operators import sales
from shopstream.schemas import SALE_DETAIL_COLUMNS, SALE_DETAIL_SCHEMA
from shopstream.sinks.tables import overwrite_partitions
from shopstream.sources.tables import read_table

# Reference SQL. SALE_WIDE_SQL builds the wide sale lines: lines of existing
# orders with buyer (age in whole years at dt), product and province.
SALE_WIDE_SQL = """
WITH lines AS (
    SELECT d.id AS order_detail_id, d.order_id, o.user_id, d.sku_id, d.sku_name, d.order_price, d.sku_num,
           o.province_id, CAST(timezone('UTC', o.create_time) AS DATE) AS dt
    FROM order_detail d JOIN order_info o ON o.id = d.order_id
), wide AS (
    SELECT l.order_detail_id, l.order_id, l.user_id, l.sku_id, u.gender AS user_gender,
           CAST(year(l.dt) - year(u.birthday)
                - CASE WHEN month(l.dt) < month(u.birthday)
                         OR (month(l.dt) = month(u.birthday) AND day(l.dt) < day(u.birthday)) THEN 1 ELSE 0 END
                AS INTEGER) AS user_age,
           u.user_level, s.price AS sku_price, l.sku_name, s.tm_id AS sku_tm_id, l.sku_num, l.order_price,
           CAST(l.order_price * l.sku_num AS DECIMAL(18,2)) AS order_amount, p.name AS province, l.dt
    FROM lines l
    LEFT JOIN user_info u ON u.id = l.user_id
    LEFT JOIN sku_info s ON s.id = l.sku_id
    LEFT JOIN base_province p ON p.id = l.province_id
), hits AS (
    SELECT * FROM wide WHERE dt = DATE '2026-02-14'
)"""

SALE_DETAIL_SQL = SALE_WIDE_SQL + "\nSELECT * FROM wide"

SALE_SEARCH_SQL = SALE_WIDE_SQL + "\nSELECT * FROM hits"

SALE_PAGE_SQL = (
    SALE_WIDE_SQL
    + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY order_detail_id) AS position, order_detail_id, order_id, user_id, sku_id,
           sku_name, user_gender, user_age, user_level, sku_price, sku_tm_id, dt,
           count(*) OVER () AS total_hits
    FROM hits
) WHERE position > 0 AND position <= 20"""
)

_SHARE_SQL = """
SELECT '{stat}' AS stat, name, value,
       CASE WHEN total > 0 THEN 100.0 * value / total END AS share
FROM (
    SELECT n.name, (SELECT count(*) FROM hits h WHERE {label} = n.name) AS value,
           (SELECT count(*) FROM hits) AS total
    FROM (VALUES {names}) n(name)
) WHERE name <> '未知' OR value > 0"""

_AGE_LABEL = (
    "CASE WHEN h.user_age IS NULL THEN '未知' WHEN h.user_age < 20 THEN '20岁以下' "
    "WHEN h.user_age <= 30 THEN '20-30岁' ELSE '30岁以上' END"
)
_GENDER_LABEL = "CASE WHEN h.user_gender = 'M' THEN '男' WHEN h.user_gender = 'F' THEN '女' ELSE '未知' END"

_AGE_SHARE = _SHARE_SQL.format(stat="age", label=_AGE_LABEL, names="('20岁以下'), ('20-30岁'), ('30岁以上'), ('未知')")
_GENDER_SHARE = _SHARE_SQL.format(stat="gender", label=_GENDER_LABEL, names="('男'), ('女'), ('未知')")

SALE_AGE_SHARE_SQL = SALE_WIDE_SQL + f"\nSELECT name, value, share FROM ({_AGE_SHARE})"
SALE_GENDER_SHARE_SQL = SALE_WIDE_SQL + f"\nSELECT name, value, share FROM ({_GENDER_SHARE})"
SALE_SHARE_STATS_SQL = SALE_WIDE_SQL + f"\n{_AGE_SHARE}\nUNION ALL\n{_GENDER_SHARE}"

SALES_BY_REGION_SQL = """
SELECT p.name, CAST(COALESCE(sum(d.sku_num), 0) AS BIGINT) AS value
FROM base_province p
LEFT JOIN order_info o ON o.province_id = p.id
LEFT JOIN order_detail d ON d.order_id = o.id
GROUP BY p.id, p.name"""

REGION_SALES_BANDS_SQL = f"""
SELECT name, value,
       CAST(CASE WHEN value < 0 THEN 0 WHEN value >= 600 THEN 7 ELSE floor(value * 6 / 600) + 1 END AS INTEGER) AS band
FROM ({SALES_BY_REGION_SQL})"""

SALES_BY_SKU_NAME_SQL = """
SELECT d.sku_name AS name, CAST(sum(d.sku_num) AS BIGINT) AS num
FROM order_detail d WHERE d.order_id IN (SELECT id FROM order_info)
GROUP BY d.sku_name"""

USER_SKU_DAILY_SQL = """
SELECT o.user_id, d.sku_id, CAST(timezone('UTC', o.create_time) AS DATE) AS dt,
       CAST(sum(d.sku_num) AS BIGINT) AS sku_num, count(DISTINCT d.order_id) AS order_count,
       CAST(sum(CAST(d.order_price * d.sku_num AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS order_amount
FROM order_detail d JOIN order_info o ON o.id = d.order_id
GROUP BY 1, 2, 3"""


BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT DISTINCT d.order_id, d.sku_id FROM order_detail d JOIN order_info o ON o.id = d.order_id
), sold AS (
    SELECT sku_id, count(*) AS n FROM items GROUP BY sku_id
), pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY 1, 2
)
SELECT sku_a, sku_b, orders, a.n AS orders_a, b.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.sku_id = sku_a JOIN sold b ON b.sku_id = sku_b"""


def _lines(spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    orders = sales.orders_in_range(read_table(spark, tables_dir, "order_info"), first, last)
    return sales.sale_lines(read_table(spark, tables_dir, "order_detail"), orders)


def _wide(spark: SparkSession, tables_dir: str, lines: DataFrame) -> DataFrame:
    return sales.sale_detail(
        lines,
        read_table(spark, tables_dir, "user_info"),
        read_table(spark, tables_dir, "sku_info"),
        read_table(spark, tables_dir, "base_province"),
    )


def sale_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per order line with buyer and product attributes."""
    return _wide(spark, tables_dir, _lines(spark, tables_dir))


def sale_detail_index(
    spark: SparkSession, tables_dir: str, index_path: str | None = None, dates: tuple[str, str] | None = None
) -> DataFrame:
    """Build the wide sale detail table partitioned by ``dt`` and return the stored rows.

    With ``dates`` (first, last) only those days are rebuilt; other days of an
    existing index are untouched.
    """
    path = index_path or f"{new_run_dir(spark, 'sale_detail_index')}/sale_detail"
    first, last = dates if dates else (None, None)
    rows = _wide(spark, tables_dir, _lines(spark, tables_dir, first, last))
    if dates:
        # A row without an id in every rebuilt day also replaces days that have no lines any more.
        span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
        rows = rows.unionByName(spark.range(1).select(F.explode(span).alias("dt")), allowMissingColumns=True)
    overwrite_partitions(rows, path, ["dt"])
    stored = read_index(spark, path)
    if dates:
        stored = stored.where(F.col("dt").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return stored.select(*SALE_DETAIL_COLUMNS)


def _hits(spark: SparkSession, tables_dir: str, date: str, keyword: str) -> DataFrame:
    lines = _lines(spark, tables_dir, date, date)
    return sales.search_hits(lines, date, keyword)


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The stored sale detail index (partitioned by ``dt``)."""
    stored = spark.read.schema(SALE_DETAIL_SCHEMA).option("basePath", index_path).parquet(index_path)
    return stored.where(F.col("order_detail_id").isNotNull())


def _wide_hits(spark: SparkSession, tables_dir: str, date: str, keyword: str, index_path: str | None) -> DataFrame:
    """A day's wide hits: from the index when there is one (one ``dt`` partition is read),
    else joined from the order tables for that day only."""
    if index_path:
        return sales.search_hits(read_index(spark, index_path), date, keyword).select(*SALE_DETAIL_COLUMNS)
    return _wide(spark, tables_dir, _hits(spark, tables_dir, date, keyword))


def sale_search(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_SALE_DATE,
    keyword: str = "",
    index_path: str | None = None,
) -> DataFrame:
    """A day's sale lines whose product name contains every word of ``keyword``."""
    return _wide_hits(spark, tables_dir, date, keyword, index_path)


def sale_page(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_SALE_DATE,
    keyword: str = "",
    offset: int = 0,
    size: int = 20,
    index_path: str | None = None,
) -> DataFrame:
    """One page of a day's hits in ``order_detail_id`` order, with the total hit count."""
    return sales.page(_wide_hits(spark, tables_dir, date, keyword, index_path), offset, size)


def _buyer_hits(spark: SparkSession, tables_dir: str, date: str, keyword: str, index_path: str | None) -> DataFrame:
    if index_path:
        return sales.search_hits(read_index(spark, index_path), date, keyword)
    return sales.with_buyer(_hits(spark, tables_dir, date, keyword), read_table(spark, tables_dir, "user_info"))


def sale_share_stats(
    spark: SparkSession, tables_dir: str, date: str = DEFAULT_SALE_DATE, keyword: str = "", index_path: str | None = None
) -> DataFrame:
    """Hits by age band and by gender, with their percentages."""
    return sales.share_stats(_buyer_hits(spark, tables_dir, date, keyword, index_path))


def sale_age_share(
    spark: SparkSession, tables_dir: str, date: str = DEFAULT_SALE_DATE, keyword: str = "", index_path: str | None = None
) -> DataFrame:
    """Hits and their percentage by age band."""
    stats = sale_share_stats(spark, tables_dir, date, keyword, index_path)
    return stats.where(F.col("stat") == "age").select("name", "value", "share")


def sale_gender_share(
    spark: SparkSession, tables_dir: str, date: str = DEFAULT_SALE_DATE, keyword: str = "", index_path: str | None = None
) -> DataFrame:
    """Hits and their percentage by buyer gender."""
    stats = sale_share_stats(spark, tables_dir, date, keyword, index_path)
    return stats.where(F.col("stat") == "gender").select("name", "value", "share")


def sale_search_page(
    spark: SparkSession,
    tables_dir: str,
    date: str = DEFAULT_SALE_DATE,
    keyword: str = "",
    offset: int = 0,
    size: int = 20,
    index_path: str | None = None,
) -> DataFrame:
    """The search endpoint's whole answer in one row: total, both share charts and one page.

    ``stat`` holds the share rows and ``detail`` the page rows, each gathered
    by a scalar subquery over at most a handful (shares) or ``size`` (page) rows.
    """
    hits = _wide_hits(spark, tables_dir, date, keyword, index_path)
    total = hits.agg(F.count(F.lit(1))).scalar()
    stats = sales.share_stats(hits).agg(F.collect_list(F.struct("stat", "name", "value", "share"))).scalar()
    rows = sales.page(hits, offset, size).drop("total_hits")
    detail = rows.agg(F.array_sort(F.collect_list(F.struct(*rows.columns)))).scalar()
    return spark.range(1).select(
        F.lit(date).cast("date").alias("dt"),
        F.lit(keyword).alias("keyword"),
        total.alias("total"),
        stats.alias("stat"),
        detail.alias("detail"),
    )


def sales_by_region(spark: SparkSession, tables_dir: str, dates: tuple[str, str] | None = None) -> DataFrame:
    """Units sold per province over an optional inclusive date range, every province listed."""
    first, last = dates if dates else (None, None)
    lines = _lines(spark, tables_dir, first, last)
    return sales.units_by_province(lines, read_table(spark, tables_dir, "base_province"))


def region_sales_bands(
    spark: SparkSession,
    tables_dir: str,
    dates: tuple[str, str] | None = None,
    low: float = 0,
    high: float = 600,
    n: int = 6,
) -> DataFrame:
    """Each province's units sold and its band among ``n`` equal-width legend bands."""
    totals = sales_by_region(spark, tables_dir, dates)
    return totals.withColumn("band", sales.legend_band(F.col("value"), low, high, n))


def sales_by_sku_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per product name as written on the order line."""
    return sales.units_by_name(read_table(spark, tables_dir, "order_detail"), read_table(spark, tables_dir, "order_info"))


def user_sku_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, distinct orders and amount per user, product and day."""
    return sales.user_sku_daily(_lines(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    return sales.bought_together(_lines(spark, tables_dir).select("order_id", "sku_id"))
