"""A small hand-made warehouse input exercising the edge cases of the build.

All rows are invented for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from starmart import schemas
from starmart.sources.tables import RawSources


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


USERS = [
    ("1", Decimal("100.00"), ts("2020-10-15 08:00:00")),
    ("2", Decimal("50.50"), ts("2020-11-01 09:30:00")),
    ("3", Decimal("0.00"), ts("2020-12-01 10:00:00")),
    ("4", Decimal("0.00"), ts("2021-01-05 11:00:00")),
    ("5", Decimal("20.00"), ts("2020-11-20 12:00:00")),
]

ITEMS = [
    ("10", "Zip Hoodie", "Acme", "M", "Apparel", Decimal("60.00")),
    ("11", "Zip Hoodie", "Acme", "", "Apparel", Decimal("48.00")),
    ("12", "Mug, Large", "Bolt", " ", "Drinkware", Decimal("12.50")),
    ("13", "Sticker", "Bolt", "Single", "Accessories", Decimal("3.00")),
]

# Line order is load order; load_seq has gaps on purpose.
EVENTS = [
    ("1", "100", "US", "desktop", "add_to_cart", "10", "2020-11-02 10:00:00"),
    ("1", "100", "US", "desktop", "purchase", "10", "2020-11-02 10:05:00"),
    ("1", "100", "US", "desktop", "purchase", "10", "2020-11-02 10:05:00"),
    ("1", "100", "US", "desktop", "purchase", "12", "2020-11-02 10:05:00"),
    ("1", "101", "CA", "mobile", "add_to_cart", "13", "2020-12-24 18:00:00"),
    ("2", "200", "DE", "mobile", "purchase", "11", "2020-12-31 23:59:59"),
    ("2", "200", "FR", "mobile", "purchase", "11", "2020-12-31 23:59:59"),
    ("2", None, "DE", "tablet", "purchase", "12", "2021-01-01 00:00:00"),
    ("3", "300", "", "desktop", "purchase", "10", "2021-01-10 12:00:00"),
    ("3", "300", " ", "desktop", "add_to_cart", "10", "2021-01-10 11:00:00"),
    ("5", "500", "US", "desktop", "add_to_cart", "13", "2021-01-31 09:00:00"),
    ("5", "500", "US", "tablet", "begin_checkout", "13", "2021-01-31 09:00:00"),
]

# Events arriving after the first build, one delivery each.
FEED = [
    ("4", "400", "GB", "mobile", "purchase", "13", "2021-02-01 08:00:00"),
    ("1", "102", "US", "desktop", "add_to_cart", "10", "2021-02-01 08:00:00"),
    ("2", "201", "DE", "mobile", "purchase", "10", "2020-11-01 10:00:00"),
    ("4", "400", "GB", "mobile", "purchase", "13", "2021-02-01 08:00:00"),
]


def sources(spark: SparkSession, events=EVENTS, items=ITEMS, users=USERS) -> RawSources:
    ev = [(i * 10 + 5, *e[:-1], ts(e[-1]) if e[-1] else None) for i, e in enumerate(events)]
    return RawSources(
        events=spark.createDataFrame(ev, schemas.SITE_EVENTS),
        items=spark.createDataFrame(items, schemas.CATALOG_ITEMS),
        users=spark.createDataFrame(users, schemas.SITE_USERS),
    )


def feed_rows(start_seq: int = 1):
    return [(start_seq + i, i, *e[:-1], ts(e[-1])) for i, e in enumerate(FEED)]
