"""From browsing to buying: which actions in the app orders follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import date_of_ms, utc_date

CLICK, CART = "clickItem", "addCart"
SPREAD = 16
# A slot is 2**22 milliseconds long, about 70 minutes.
SLOT_BITS = 22


def last_actions(lines: DataFrame, actions: DataFrame, slot_bits: int = SLOT_BITS) -> DataFrame:
    """Each order line with the buyer's last action on its item up to the order's time.

    ``lines`` has ``sku_id``, ``user_id`` and ``order_time``; ``actions`` has ``itemid``,
    ``uid``, ``ts``, ``kafka_partition``, ``kafka_offset`` and ``evid``. Actions of one
    millisecond are ordered by their place in the topic.

    An item that everyone looks at, even one that a single account requests without end,
    is cut by time: a task orders the actions of one slot only. What lies before a slot is
    one row, the last action of all earlier slots, found from one row per slot.

    Few of the items that users look at are ordered by them, so actions without any order
    line of their user and item are dropped before all this.
    """
    slot = lambda ts: F.shiftright(ts, slot_bits).alias("slot")
    action = F.struct("ts", "kafka_partition", "kafka_offset", "evid")
    seen = actions.select(F.col("itemid").alias("sku_id"), "uid", slot(F.col("ts")), "ts", action.alias("action"))
    bought = lines.select(F.col("user_id").cast("string").alias("uid"), F.floor(F.unix_micros("order_time") / 1000).alias("ts"), F.struct("*").alias("line"))
    bought = bought.select(F.col("line.sku_id").alias("sku_id"), "uid", slot(F.col("ts")), "ts", "line")

    same = lambda keys: [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    pairs = bought.select(F.col("sku_id").alias("_sku_id"), F.col("uid").alias("_uid")).distinct()
    seen = seen.join(pairs, same(["sku_id", "uid"]), "left_semi")

    key = ["sku_id", "uid", "slot"]
    within = Window.partitionBy(*key).orderBy("ts", F.col("line").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = seen.unionByName(bought, allowMissingColumns=True).withColumn("last", F.max("action").over(within))

    # Both the lines and the slots' last actions come from the same shuffled rows.
    slots = ordered.groupBy(*key).agg(F.max("last").alias("latest"), F.count("line").alias("lines"))
    before = Window.partitionBy("sku_id", "uid").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.withColumn("carried", F.max("latest").over(before)).where("carried is not null and lines > 0").select(*[F.col(k).alias(f"_{k}") for k in key], "carried")
    # A null-safe match puts no filter on one side only, so that both still share the shuffle.
    return ordered.where("line is not null").join(carried, same(key), "left").select("line.*", F.coalesce("last", "carried").alias("action"))


def purchase_funnel(event_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Users per day and page who click an item there, then fill the cart, then order.

    Steps must follow each other strictly within one UTC date. A user has passed a step if
    the last possible one comes after their first click: the last filled cart, and the last
    one before the day's last order. So a user's day needs a few extremes for each page, and
    never a list of events; a busy user's events are spread over ``SPREAD`` tasks.
    """
    user_day = ["log_date", "uid"]
    part = F.pmod(F.xxhash64("kafka_offset"), F.lit(SPREAD)).cast("int").alias("part")
    page = F.when(F.col("evid") == CLICK, F.col("pgid")).alias("pgid")
    events = event_rows.where((F.col("uid") != "") & ((F.col("evid") == CART) | ((F.col("evid") == CLICK) & F.col("pgid").isNotNull())))
    events = events.select(date_of_ms(F.col("ts")).alias("log_date"), "uid", page, (F.col("ts") * 1000).alias("at"), part)
    last_orders = orders.where("user_id is not null").groupBy(utc_date(F.col("create_time")).alias("log_date"), F.col("user_id").cast("string").alias("uid")).agg(F.max(F.unix_micros("create_time")).alias("ordered_at"))
    last_orders = last_orders.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))

    before_order = F.max(F.when(F.col("at") < F.col("ordered_at"), F.col("at"))).alias("bought")
    parts = events.join(last_orders, [*user_day, "part"], "left").groupBy(*user_day, "part", "pgid").agg(F.min("at").alias("first"), F.max("at").alias("last"), before_order)
    pages = parts.repartition(*user_day).groupBy(*user_day, "pgid").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("bought").alias("bought"))
    # The row without a page holds the carts of the user's day.
    carts = lambda column: F.max(F.when(F.col("pgid").isNull(), F.col(column))).over(Window.partitionBy(*user_day)).alias(f"cart_{column}")
    pages = pages.select("log_date", "pgid", "first", carts("last"), carts("bought")).where("pgid is not null")
    after = lambda column: F.count_if(F.coalesce(F.col(column) > F.col("first"), F.lit(False)))
    return pages.groupBy("log_date", "pgid").agg(F.count(F.lit(1)).alias("clicked"), after("cart_last").alias("carted"), after("cart_bought").alias("ordered"))
