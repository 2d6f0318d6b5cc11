"""Declared schemas of the raw sources and the warehouse tables.

Sources are always read with these schemas, never inferred, so that a file
with a drifted layout fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
MONEY_MEAN = T.DecimalType(14, 6)

# The seven data columns of an event, in file order.
EVENT_COLUMNS = ["user_id", "ga_session_id", "country", "device", "type", "item_id", "date"]

# Dedup key: an event repeats another when these six agree; country is not part of it.
DEDUP_KEY = ["ga_session_id", "user_id", "item_id", "type", "device", "date"]

ITEM_COLUMNS = ["item_id", "name", "brand", "variant", "category", "price_in_usd"]
USER_COLUMNS = ["user_id", "ltv", "date"]

_EVENT_FIELDS = [
    T.StructField("user_id", T.StringType()),
    T.StructField("ga_session_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
]

SITE_EVENTS = T.StructType([T.StructField("load_seq", T.LongType())] + _EVENT_FIELDS)

EVENT_FEED = T.StructType(
    [T.StructField("feed_seq", T.LongType()), T.StructField("batch_no", T.IntegerType())]
    + _EVENT_FIELDS
)

CATALOG_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price_in_usd", MONEY),
    ]
)

SITE_USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("ltv", MONEY),
        T.StructField("date", T.TimestampNTZType()),
    ]
)

CLEANED_EVENTS = T.StructType([T.StructField("event_id", T.LongType())] + _EVENT_FIELDS)

FACT_COLUMNS = [
    "fact_id", "user_id", "item_id", "price_in_usd", "brand", "category", "device",
    "country", "ltv", "ga_session_id", "date_id", "month", "day", "day_of_week",
]

DIM_DATE_COLUMNS = ["date_id", "year", "month", "day", "day_of_week"]
