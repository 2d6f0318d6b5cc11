"""The three published marts over the sales fact.

Each mart reads only "mart facts": facts that carry a session id. The
DataFrame builders serve direct use; the SQL texts define the catalog views,
which are re-evaluated on every read so later fact appends show at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import mean_half_up
from starmart.schemas import MONEY_SUM


def mart_facts(fact: DataFrame) -> DataFrame:
    """Facts with a session id, the input of every mart and analysis."""
    return fact.where(F.col("ga_session_id").isNotNull())


def customer_purchase_summary(fact: DataFrame) -> DataFrame:
    """Per (user_id, country, device): distinct sessions, revenue, mean price.

    Ordered by total_revenue descending.
    """
    return (
        mart_facts(fact)
        .groupBy("user_id", "country", "device")
        .agg(
            F.count_distinct("ga_session_id").alias("total_sessions"),
            F.sum("price_in_usd").cast(MONEY_SUM).alias("total_revenue"),
            F.count(F.lit(1)).alias("__n"),
        )
        .select(
            "user_id",
            "country",
            "device",
            "total_sessions",
            "total_revenue",
            mean_half_up("total_revenue", "__n").alias("avg_purchase_value"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def sales_by_item_category(fact: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Per (category, name, brand) of the item: purchases, revenue, mean price.

    Items sharing all three merge. Ordered by purchase_count descending.
    """
    items = dim_item.select(
        F.col("item_id").alias("__iid"),
        F.col("category").alias("__category"),
        F.col("name").alias("__name"),
        F.col("brand").alias("__brand"),
    )
    return (
        mart_facts(fact)
        .select(F.col("item_id").alias("__iid"), "price_in_usd")
        .join(items, "__iid")
        .groupBy(
            F.col("__category").alias("category"),
            F.col("__name").alias("name"),
            F.col("__brand").alias("brand"),
        )
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.sum("price_in_usd").cast(MONEY_SUM).alias("total_revenue"),
        )
        .select(
            "category",
            "name",
            "brand",
            "purchase_count",
            "total_revenue",
            mean_half_up("total_revenue", "purchase_count").alias("avg_item_price"),
        )
        .orderBy(F.desc("purchase_count"))
    )


def user_ltv_summary(dim_users: DataFrame, fact: DataFrame) -> DataFrame:
    """Per buying user: ltv, purchase rows, revenue and mean purchase value.

    total_sessions counts fact rows, not distinct sessions. The fact is
    aggregated by user first, so only one row per buyer meets the user table.
    """
    per_user = (
        mart_facts(fact)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_sessions"),
            F.sum("price_in_usd").cast(MONEY_SUM).alias("total_revenue"),
        )
    )
    users = dim_users.select("user_id", F.col("ltv").alias("lifetime_value"))
    return per_user.join(users, "user_id").select(
        "user_id",
        "lifetime_value",
        "total_sessions",
        "total_revenue",
        mean_half_up("total_revenue", "total_sessions").alias("avg_purchase_value"),
    )


def _avg_sql(total: str, count: str) -> str:
    return f"CAST(try_divide({total}, CAST({count} AS DECIMAL(20,0))) AS DECIMAL(14,6))"


def customer_purchase_summary_sql(fact_table: str) -> str:
    """View text of the customer mart over a stored fact table."""
    return f"""
SELECT user_id, country, device,
       COUNT(DISTINCT ga_session_id) AS total_sessions,
       CAST(SUM(price_in_usd) AS DECIMAL(20,2)) AS total_revenue,
       {_avg_sql('SUM(price_in_usd)', 'COUNT(1)')} AS avg_purchase_value
FROM {fact_table}
WHERE ga_session_id IS NOT NULL
GROUP BY user_id, country, device
ORDER BY total_revenue DESC"""


def sales_by_item_category_sql(fact_table: str, item_table: str) -> str:
    """View text of the product mart over stored fact and item tables."""
    return f"""
SELECT i.category, i.name, i.brand,
       COUNT(1) AS purchase_count,
       CAST(SUM(f.price_in_usd) AS DECIMAL(20,2)) AS total_revenue,
       {_avg_sql('SUM(f.price_in_usd)', 'COUNT(1)')} AS avg_item_price
FROM {fact_table} AS f
JOIN {item_table} AS i ON f.item_id = i.item_id
WHERE f.ga_session_id IS NOT NULL
GROUP BY i.category, i.name, i.brand
ORDER BY purchase_count DESC"""


def user_ltv_summary_sql(fact_table: str, user_table: str) -> str:
    """View text of the lifetime-value mart over stored fact and user tables."""
    return f"""
SELECT u.user_id, u.ltv AS lifetime_value,
       f.total_sessions, f.total_revenue,
       {_avg_sql('f.total_revenue', 'f.total_sessions')} AS avg_purchase_value
FROM (SELECT user_id, COUNT(1) AS total_sessions,
             CAST(SUM(price_in_usd) AS DECIMAL(20,2)) AS total_revenue
      FROM {fact_table}
      WHERE ga_session_id IS NOT NULL
      GROUP BY user_id) AS f
JOIN {user_table} AS u ON u.user_id = f.user_id"""
