"""Fixed schemas of the landed tables, the streams and the result tables.

Sources are always read with these schemas: no inference, so a stream and a
batch read of the same folder agree, and a malformed file cannot change types.
"""

from pyspark.sql import types as T

_SQL_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "date": T.DateType(), "decimal(16,2)": T.DecimalType(16, 2)}


def columns(**types: str) -> T.StructType:
    """A schema from column names and their SQL types; unlike DDL text it needs no session."""
    return T.StructType([T.StructField(name, _SQL_TYPES[sql_type]) for name, sql_type in types.items()])


_COLUMN_IMAGE = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("is_null", T.BooleanType()),
            T.StructField("is_key", T.BooleanType()),
            T.StructField("updated", T.BooleanType()),
            T.StructField("mysql_type", T.StringType()),
        ]
    )
)

# Log messages as landed from the startup and event topics.
LOG_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Raw collector requests (form-encoded bodies).
LOG_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("client_time", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# Decoded binary-log entries of the shop database.
CHANGE_ENTRIES = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("execute_time", T.TimestampType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("decode_error", T.StringType()),
        T.StructField(
            "row_changes",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("before_columns", _COLUMN_IMAGE),
                        T.StructField("after_columns", _COLUMN_IMAGE),
                    ]
                )
            ),
        ),
    ]
)

ORDER_INFO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("province_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("total_amount", T.DecimalType(16, 2)),
        T.StructField("create_time", T.TimestampType()),
        T.StructField("operate_time", T.TimestampType()),
    ]
)

ORDER_DETAIL = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("order_price", T.DecimalType(10, 2)),
        T.StructField("sku_num", T.LongType()),
        T.StructField("create_time", T.TimestampType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login_name", T.StringType()),
        T.StructField("nick_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthday", T.DateType()),
        T.StructField("user_level", T.IntegerType()),
        T.StructField("create_time", T.TimestampType()),
    ]
)

SKU_INFO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("spu_id", T.LongType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("tm_id", T.LongType()),
        T.StructField("category3_id", T.LongType()),
        T.StructField("create_time", T.TimestampType()),
    ]
)

BASE_PROVINCE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("area_code", T.StringType()),
    ]
)

TABLES = {
    "log_records": LOG_RECORDS,
    "log_requests": LOG_REQUESTS,
    "change_entries": CHANGE_ENTRIES,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "user_info": USER_INFO,
    "sku_info": SKU_INFO,
    "base_province": BASE_PROVINCE,
}

# Optional string fields of a startup log, in the DAU table's column order.
STARTUP_FIELDS = ["uid", "appid", "area", "os", "ch", "type", "vs"]

# The DAU table: one row per (log_date, mid).
DAU_COLUMNS = ["mid", *STARTUP_FIELDS, "log_date", "log_hour", "ts"]

DAU_TABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["mid", *STARTUP_FIELDS]]
    + [
        T.StructField("log_date", T.DateType()),
        T.StructField("log_hour", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

# The DAU table as the stream writes it: each row also records the micro-batch
# that added it, so a batch's own rows can be found again (by file statistics)
# when summaries are refreshed. Batch-built tables leave it null.
DAU_LEDGER = T.StructType(DAU_TABLE.fields + [T.StructField("batch_id", T.LongType())])

SALE_DETAIL_COLUMNS = [
    "order_detail_id",
    "order_id",
    "user_id",
    "sku_id",
    "user_gender",
    "user_age",
    "user_level",
    "sku_price",
    "sku_name",
    "sku_tm_id",
    "sku_num",
    "order_price",
    "order_amount",
    "province",
    "dt",
]

SALE_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("order_detail_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("user_gender", T.StringType()),
        T.StructField("user_age", T.IntegerType()),
        T.StructField("user_level", T.IntegerType()),
        T.StructField("sku_price", T.DecimalType(10, 2)),
        T.StructField("sku_name", T.StringType()),
        T.StructField("sku_tm_id", T.LongType()),
        T.StructField("sku_num", T.LongType()),
        T.StructField("order_price", T.DecimalType(10, 2)),
        T.StructField("order_amount", T.DecimalType(18, 2)),
        T.StructField("province", T.StringType()),
        T.StructField("dt", T.DateType()),
    ]
)
