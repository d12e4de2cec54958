"""Item rankings over behaviour events: the most clicked, carted and favourited products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import date_of_ms

# The event actions ranked, as the app names them: item click, cart add, favourite.
RANKED_ACTIONS = ("clickItem", "addCart", "addFavor")


def item_action_ranking(
    event_rows: DataFrame,
    items: DataFrame,
    actions: tuple[str, ...] = RANKED_ACTIONS,
    top: int = 10,
    zone: str = "UTC",
) -> DataFrame:
    """The ``top`` items per day and action by event count, with their catalog names.

    Event rows must be distinct records. Counting is a hash aggregation on
    ``(day, action, item)`` with map-side partial counts, so a hot device or a
    hot item only adds to partial counts spread over many tasks. The top-k
    per ``(day, action)`` is a ranking window with a limit, which Spark runs
    as a partial group limit before its exchange: each ranking task then
    receives at most ``top`` rows per upstream partition. Ties go to the
    smaller item id; items missing from the catalog keep a null name.
    """
    counted = (
        event_rows.where(F.col("evid").isin(list(actions)) & F.col("itemid").isNotNull())
        .select(date_of_ms(F.col("ts"), zone).alias("log_date"), F.col("evid").alias("action"), "itemid")
        .groupBy("log_date", "action", "itemid")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    order = Window.partitionBy("log_date", "action").orderBy(F.col("events").desc(), F.col("itemid"))
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = items.select(F.col("id").alias("itemid"), "sku_name")
    return ranked.join(names, "itemid", "left").select("log_date", "action", "rank", "itemid", "sku_name", "events")
