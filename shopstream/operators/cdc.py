"""New orders from the database change feed.

An entry of the feed is one change statement: its envelope names the database,
table and operation, and ``row_changes`` holds one before/after image per
changed row. Entries are delivered at least once, identified by
``(log_file, log_offset)``.

All filters here are plain column predicates on the envelope, so Spark pushes
them into the Parquet scan; exploding and typing run map-side, and the only
shuffle deduplicates the already-narrowed result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.config import ORDER_TABLE, SUBSCRIBED_DATABASE
from shopstream.functions.time import hour_start_utc, parse_utc_datetime

ENTRY_KEY = ["log_file", "log_offset"]
ROW_KEY = ["log_file", "log_offset", "row_index"]

# Columns of an order_info row image and their SQL types in the typed view.
ORDER_COLUMNS = [
    ("id", "bigint"),
    ("user_id", "bigint"),
    ("province_id", "int"),
    ("order_status", "string"),
    ("payment_way", "string"),
    ("total_amount", "decimal(16,2)"),
    ("consignee", "string"),
    ("delivery_address", "string"),
    ("order_comment", "string"),
    ("create_time", "timestamp"),
    ("operate_time", "timestamp"),
]

# The same columns in a copy of the table, whose keys are all 64-bit.
MIRROR_COLUMNS = [(name, "bigint" if name == "province_id" else sql_type) for name, sql_type in ORDER_COLUMNS]


def _row_count() -> Column:
    return F.when(F.col("row_changes").isNotNull(), F.size("row_changes")).cast("int")


def subscribed(entries: DataFrame, database: str = SUBSCRIBED_DATABASE) -> DataFrame:
    """Entries of the subscribed database (exact name match)."""
    return entries.where(F.col("schema_name") == database)


def envelopes(entries: DataFrame, database: str = SUBSCRIBED_DATABASE) -> DataFrame:
    """One row per subscribed entry, markers and undecodable entries included.

    The row count is taken before the deduplication shuffle, so the row images
    never travel through it.
    """
    rows = subscribed(entries, database).select(
        "log_file", "log_offset", "execute_time", "entry_type", "table_name", "event_type",
        _row_count().alias("row_count"),
    )
    return rows.dropDuplicates(ENTRY_KEY)


def _rowdata(entries: DataFrame, database: str) -> DataFrame:
    return subscribed(entries, database).where(F.col("entry_type") == "ROWDATA")


def rowdata_entries(entries: DataFrame, database: str = SUBSCRIBED_DATABASE) -> DataFrame:
    """Decoded row-data entries; transaction markers and undecodable entries are not here."""
    good = _rowdata(entries, database).where(F.col("decode_error").isNull())
    rows = good.select("log_file", "log_offset", "table_name", "event_type", _row_count().alias("row_count"))
    return rows.dropDuplicates(ENTRY_KEY)


def undecodable_entries(entries: DataFrame, database: str = SUBSCRIBED_DATABASE) -> DataFrame:
    """The reject output: subscribed entries whose payload failed to decode, with the error."""
    bad = subscribed(entries, database).where(F.col("decode_error").isNotNull())
    rows = bad.select("log_file", "log_offset", "execute_time", "entry_type", "table_name", "event_type", "decode_error")
    return rows.dropDuplicates(ENTRY_KEY)


def order_insert_filter(entries: DataFrame, database: str = SUBSCRIBED_DATABASE, table: str = ORDER_TABLE) -> DataFrame:
    """Decoded INSERT entries of the order table (no deduplication)."""
    return _rowdata(entries, database).where(
        F.col("decode_error").isNull() & (F.col("table_name") == table) & (F.col("event_type") == "INSERT")
    )


def order_inserts(entries: DataFrame, database: str = SUBSCRIBED_DATABASE, table: str = ORDER_TABLE) -> DataFrame:
    """One row per order-insert entry with its number of inserted rows."""
    rows = order_insert_filter(entries, database, table).select(
        "log_file", "log_offset", "execute_time", _row_count().alias("row_count")
    )
    return rows.dropDuplicates(ENTRY_KEY)


def explode_rows(inserts: DataFrame) -> DataFrame:
    """One record per inserted row: ``row_index`` (0-based) and its ``after_columns``."""
    exploded = inserts.select(
        "log_file", "log_offset", "execute_time",
        F.posexplode("row_changes").alias("row_index", "_change"),
    )
    return exploded.select(
        "log_file", "log_offset", "execute_time",
        F.col("row_index").cast("int").alias("row_index"),
        F.col("_change.after_columns").alias("after_columns"),
    )


def after_image(after_columns: Column) -> Column:
    """Fold a row image's ``(name, value)`` list into one map.

    A column flagged ``is_null`` maps to null; an empty value not flagged null
    stays ``""``. Names and values are untouched; of a repeated name the last counts.
    """
    pairs = F.transform(
        after_columns,
        lambda c: F.struct(c["name"].alias("key"), F.when(~F.coalesce(c["is_null"], F.lit(False)), c["value"]).alias("value")),
    )
    later = lambda i: F.slice(after_columns, i + 2, F.size(after_columns))
    last = F.filter(pairs, lambda c, i: ~F.exists(later(i), lambda other: other["name"] == c["key"]))
    return F.map_from_entries(last)


def typed_value(image: Column, name: str, sql_type: str) -> Column:
    """The image's value for ``name`` in ``sql_type``; absent, null or unconvertible text is null."""
    text = F.try_element_at(image, F.lit(name))
    if sql_type == "string":
        return text
    if sql_type == "timestamp":
        return parse_utc_datetime(text)
    return text.try_cast(sql_type)


def row_images(entries: DataFrame) -> DataFrame:
    """One row per inserted order row with its number of after-image columns."""
    rows = explode_rows(order_insert_filter(entries)).select(
        *ROW_KEY, F.size("after_columns").cast("int").alias("column_count")
    )
    return rows.dropDuplicates(ROW_KEY)


def after_images(entries: DataFrame) -> DataFrame:
    """One row per inserted order row with its after image as a name-to-value map."""
    rows = explode_rows(order_insert_filter(entries)).select(*ROW_KEY, after_image(F.col("after_columns")).alias("image"))
    return rows.dropDuplicates(ROW_KEY)


def typed_orders(entries: DataFrame) -> DataFrame:
    """Typed view of the inserted orders: one column per order field."""
    images = explode_rows(order_insert_filter(entries)).select(*ROW_KEY, after_image(F.col("after_columns")).alias("_image"))
    typed = images.select(*ROW_KEY, *[typed_value(F.col("_image"), n, t).alias(n) for n, t in ORDER_COLUMNS])
    return typed.dropDuplicates(ROW_KEY)


def order_records(entries: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each inserted order as one JSON object: column names to string values, SQL NULL as null.

    ``extra`` names entry columns to carry along (e.g. ``execute_time``).
    """
    rows = explode_rows(order_insert_filter(entries)).select(
        *ROW_KEY, *extra, F.to_json(after_image(F.col("after_columns"))).alias("value")
    )
    return rows.dropDuplicates(ROW_KEY)


def order_totals_hourly(typed: DataFrame) -> DataFrame:
    """New orders per UTC hour of ``create_time``: count and summed amount (nulls ignored)."""
    dated = typed.where(F.col("create_time").isNotNull())
    return dated.groupBy(hour_start_utc(F.col("create_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount")
    )


def order_states(entries: DataFrame, database: str = SUBSCRIBED_DATABASE, table: str = ORDER_TABLE, extra: tuple[str, ...] = ()) -> DataFrame:
    """What each changed row of the order table says about an order, with its place in the feed.

    A row first removes the order of its before image (``stored`` false, only the id set),
    then stores its after image. An image without a readable id says nothing. ``extra``
    names entry columns to carry along.
    """
    changed = _rowdata(entries, database).where(
        F.col("decode_error").isNull() & (F.col("table_name") == table) & F.col("event_type").isin("INSERT", "UPDATE", "DELETE")
    )
    rows = changed.select(*ENTRY_KEY, *extra, F.posexplode("row_changes").alias("row_index", "_change")).select(
        *ENTRY_KEY, *extra, "row_index", after_image(F.col("_change.before_columns")).alias("_before"), after_image(F.col("_change.after_columns")).alias("_after")
    )
    removed = F.struct(*[(typed_value(F.col("_before"), n, t) if n == "id" else F.lit(None).cast(t)).alias(n) for n, t in MIRROR_COLUMNS], F.lit(False).alias("stored"))
    stored = F.struct(*[typed_value(F.col("_after"), n, t).alias(n) for n, t in MIRROR_COLUMNS], F.lit(True).alias("stored"))
    states = rows.select(*ROW_KEY, *extra, F.inline(F.array(removed, stored))).where(F.col("id").isNotNull())
    return states.select(*[name for name, _ in MIRROR_COLUMNS], *ROW_KEY, "stored", *extra)


# Bytes of the feed, as a power of two, within which a task orders the states of one order.
SLOT_BITS = 20


def order_versions(states: DataFrame, slot_bits: int = SLOT_BITS) -> DataFrame:
    """The versions of each order: ``valid_from`` its state's ``execute_time``, ``valid_to`` that of the next state.

    ``states`` are distinct ``order_states`` with their ``execute_time``. ``known`` counts the
    states of the order. The feed is cut into slots, so an order that changes without end is
    spread over tasks; the first state of each slot tells the slot before it what comes next.
    """
    slot = ["id", "log_file", "slot"]
    places = ["log_offset", "row_index", "stored"]
    states = states.withColumn("slot", F.shiftright("log_offset", slot_bits))
    slots = states.groupBy(*slot).agg(F.min_by("execute_time", F.struct(*places)).alias("first"), F.count(F.lit(1)).alias("states"))
    order = Window.partitionBy("id")
    slots = slots.select(
        *slot, F.lead("first").over(order.orderBy("log_file", "slot")).alias("later"), F.sum("states").over(order).alias("known")
    )
    following = F.lead("execute_time").over(Window.partitionBy(*slot).orderBy(*places))
    versions = states.withColumn("next", following).where("stored").join(slots, slot)
    return versions.withColumnRenamed("execute_time", "valid_from").withColumn("valid_to", F.coalesce("next", "later")).drop("slot", "stored", "next", "later")
