"""Analyses of customer behaviour, lifetime value and sales over the star.

Inputs are mart facts (facts with a session), the marts, cleaned events or
the user dimension. Grouped results are small (countries, devices,
categories); where a whole-table figure such as a total or a quantile is
needed, it is computed as a one-row aggregate and attached through an
equi-join on a constant key, whose build side is provably one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import weekday_number
from starmart.operators.combine import attach_one_row
from starmart.operators.marts import mart_facts
from starmart.operators.quantiles import exact_quantiles
from starmart.schemas import MONEY_SUM

_attach = attach_one_row


def _revenue(c: str = "price_in_usd") -> Column:
    return F.sum(c).cast(MONEY_SUM)


def revenue_by_country_device(fact: DataFrame) -> DataFrame:
    """Purchases, revenue and share of total revenue per (country, device)."""
    facts = mart_facts(fact)
    groups = facts.groupBy("country", "device").agg(
        F.count(F.lit(1)).alias("purchases"), _revenue().alias("revenue")
    )
    total = facts.agg(_revenue().alias("__total"))
    share = F.when(
        F.col("__total") != 0,
        F.col("revenue").cast(T.DoubleType()) * F.lit(100.0) / F.col("__total").cast(T.DoubleType()),
    )
    return _attach(groups, total).select(
        "country", "device", "purchases", "revenue", share.alias("revenue_share_pct")
    )


def purchase_value_variance(customer_mart: DataFrame) -> DataFrame:
    """Mean and sample variance of customers' avg_purchase_value per (country, device)."""
    v = F.col("avg_purchase_value").cast(T.DoubleType())
    return customer_mart.groupBy("country", "device").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(v).alias("mean_avg_purchase_value"),
        F.var_samp(v).alias("var_avg_purchase_value"),
    )


def top_device_by_country(fact: DataFrame) -> DataFrame:
    """Per country, every device whose revenue equals the country's highest."""
    per_pair = mart_facts(fact).groupBy("country", "device").agg(_revenue().alias("revenue"))
    best = Window.partitionBy("country")
    return (
        per_pair.withColumn("__best", F.max("revenue").over(best))
        .where(F.col("revenue") == F.col("__best"))
        .select("country", "device", "revenue")
    )


def sessions_per_user(cleaned: DataFrame) -> DataFrame:
    """Distinct users, distinct (user, session) pairs and their ratio.

    Two groupings over cleaned events with a session: by country and by
    device. Columns: dimension, value, users, sessions, sessions_per_user.
    """
    base = cleaned.where(F.col("ga_session_id").isNotNull()).select(
        "country", "device", "user_id", "ga_session_id"
    )
    pair = F.struct("user_id", "ga_session_id")
    parts = []
    for dim in ("country", "device"):
        parts.append(
            base.groupBy(F.col(dim).alias("value"))
            .agg(
                F.count_distinct("user_id").alias("users"),
                F.count_distinct(pair).alias("sessions"),
            )
            .select(
                F.lit(dim).alias("dimension"),
                "value",
                "users",
                "sessions",
                F.try_divide(F.col("sessions").cast("double"), F.col("users").cast("double")).alias(
                    "sessions_per_user"
                ),
            )
        )
    return parts[0].unionByName(parts[1])


def distinct_sessions_approx(cleaned: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Events and approximate distinct (user, session) pairs per (country, device).

    One theta sketch per group bounds memory for any group size. A sketch holds
    2^``log2_entries`` hashes, so it counts exactly up to that many pairs and
    has a standard error of about 0.8% beyond. Tasks sketch their own rows before the
    shuffle, so large groups cost one sketch per task.
    """
    pair = F.xxhash64("user_id", "ga_session_id")
    return (
        cleaned.where(F.col("ga_session_id").isNotNull())
        .groupBy("country", "device")
        .agg(
            F.count(F.lit(1)).alias("exact_events"),
            F.theta_sketch_estimate(F.theta_sketch_agg(pair, log2_entries)).alias("approx_sessions"),
        )
    )


def ltv_revenue_relationship(ltv_mart: DataFrame) -> DataFrame:
    """Buyers, Pearson correlation, and least-squares slope and intercept.

    x = lifetime_value, y = total_revenue over buyers with a known ltv.
    Correlation is null for fewer than two buyers or a constant variable;
    slope and intercept are null for fewer than two buyers or constant x.
    """
    x = F.col("lifetime_value").cast(T.DoubleType())
    y = F.col("total_revenue").cast(T.DoubleType())
    stats = ltv_mart.where(F.col("lifetime_value").isNotNull()).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.covar_samp(x, y).alias("__cov"),
        F.var_samp(x).alias("__vx"),
        F.var_samp(y).alias("__vy"),
        F.avg(x).alias("__mx"),
        F.avg(y).alias("__my"),
        # Rounding can leave a constant a tiny variance, so compare its ends.
        (F.min(x) < F.max(x)).alias("__x_varies"),
        (F.min(y) < F.max(y)).alias("__y_varies"),
    )
    enough = F.col("buyers") >= 2
    slope = F.when(enough & F.col("__x_varies"), F.col("__cov") / F.col("__vx"))
    corr = F.when(
        enough & F.col("__x_varies") & F.col("__y_varies"),
        F.col("__cov") / F.sqrt(F.col("__vx") * F.col("__vy")),
    )
    return stats.select(
        F.col("buyers").cast(T.LongType()),
        corr.alias("correlation"),
        slope.alias("slope"),
        (F.col("__my") - slope * F.col("__mx")).alias("intercept"),
    )


def _buyer_activity(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    per_buyer = mart_facts(fact).groupBy("user_id").agg(
        F.count_distinct("ga_session_id").alias("sessions"),
        F.count(F.lit(1)).alias("purchases"),
    )
    return per_buyer.join(dim_users.select("user_id", "ltv"), "user_id").where(
        F.col("ltv").isNotNull()
    )


def high_ltv_users(fact: DataFrame, dim_users: DataFrame, quantile: float = 0.9, approximate: bool = False) -> DataFrame:
    """Buyers at or above the ``quantile`` of buyers' ltv, with their activity.

    The exact threshold interpolates linearly between order statistics; the
    approximate one is a sketch quantile with bounded memory.
    Columns: user_id, ltv, sessions, purchases, purchases_per_session.
    """
    buyers = _buyer_activity(fact, dim_users)
    if approximate:
        cut = buyers.agg(F.percentile_approx("ltv", quantile, 10_000).cast(T.DoubleType()).alias("__cut"))
    else:
        together = buyers.select(F.lit(True).alias("all"), "ltv")
        cut = exact_quantiles(together, "all", "ltv", [quantile]).select(F.col("quantiles")[0].alias("__cut"))
    return (
        _attach(buyers, cut)
        .where(F.col("ltv").cast(T.DoubleType()) >= F.col("__cut"))
        .select(
            "user_id",
            "ltv",
            "sessions",
            "purchases",
            (F.col("purchases").cast("double") / F.col("sessions").cast("double")).alias(
                "purchases_per_session"
            ),
        )
    )


def ltv_by_country(dim_users: DataFrame, approximate: bool = False) -> DataFrame:
    """Users, mean, min, quartiles and max of ltv per country (null country is a group).

    Exact quartiles interpolate between order statistics. The approximate
    form returns sketch quartiles that are values of the group, for user
    bases too large to count every distinct value.
    """
    ltv = F.col("ltv")
    quartiles = [0.25, 0.5, 0.75]
    sketch = F.percentile_approx(ltv, quartiles, 10_000) if approximate else F.lit(None)
    agg = dim_users.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(ltv.cast(T.DoubleType())).alias("mean_ltv"),
        F.min(ltv).alias("min_ltv"),
        sketch.alias("__q"),
        F.max(ltv).alias("max_ltv"),
    )
    if not approximate:
        exact = exact_quantiles(dim_users, "country", "ltv", quartiles).select(F.col("country").alias("__country"), F.col("quantiles").alias("__q"))
        agg = agg.drop("__q").join(exact, F.col("country").eqNullSafe(F.col("__country")), "left")
    return agg.select(
        "country",
        "users",
        "mean_ltv",
        "min_ltv",
        F.col("__q")[0].alias("q1_ltv"),
        F.col("__q")[1].alias("median_ltv"),
        F.col("__q")[2].alias("q3_ltv"),
        "max_ltv",
    )


def _category_totals(product_mart: DataFrame) -> DataFrame:
    return product_mart.groupBy("category").agg(
        F.sum("purchase_count").cast(T.LongType()).alias("purchases"),
        F.sum("total_revenue").cast(MONEY_SUM).alias("revenue"),
    )


def category_revenue(product_mart: DataFrame) -> DataFrame:
    """Categories with purchases, revenue and rank by revenue (ties share a rank).

    The window runs over the per-category totals, one row per category.
    """
    ranked = Window.orderBy(F.desc("revenue"))
    return _category_totals(product_mart).select(
        "category", "purchases", "revenue", F.rank().over(ranked).cast(T.IntegerType()).alias("revenue_rank")
    )


def top_products_by_category(product_mart: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` products by purchase_count per category; ties by name, brand."""
    order = Window.partitionBy("category").orderBy(
        F.desc("purchase_count"), F.asc_nulls_last("name"), F.asc_nulls_last("brand")
    )
    return (
        product_mart.withColumn("product_rank", F.row_number().over(order).cast(T.IntegerType()))
        .where(F.col("product_rank") <= n)
        .select("category", "product_rank", "name", "brand", "purchase_count", "total_revenue")
    )


def best_category_avg_price(product_mart: DataFrame, n: int = 3) -> DataFrame:
    """Revenue per unit in the ``n`` categories with the most units."""
    totals = _category_totals(product_mart).select(
        "category", F.col("purchases").alias("units"), "revenue"
    )
    return (
        totals.orderBy(F.desc("units"), F.asc_nulls_last("category"))
        .limit(n)
        .select(
            "category",
            "units",
            "revenue",
            (F.col("revenue").cast("double") / F.col("units").cast("double")).alias("avg_price"),
        )
    )


def _dated(fact: DataFrame) -> DataFrame:
    return mart_facts(fact).where(F.col("date_id").isNotNull())


def _units_revenue(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("units"), _revenue().alias("revenue")
    )


def sales_trend(fact: DataFrame, grain: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Units and revenue per period, optionally per extra fact columns.

    ``grain`` is 'day' (column sales_day), 'week' (week_start, weeks begin
    on Monday), 'month' (month_start) or 'weekday' (day_of_week and
    weekday_number, Monday = 1).
    """
    d = F.to_date(F.col("date_id"))
    if grain == "day":
        return _units_revenue(_dated(fact), d.alias("sales_day"), *by)
    if grain == "week":
        return _units_revenue(_dated(fact), F.date_trunc("week", d).cast(T.DateType()).alias("week_start"), *by)
    if grain == "month":
        return _units_revenue(_dated(fact), F.trunc(d, "month").alias("month_start"), *by)
    if grain == "weekday":
        return _units_revenue(
            _dated(fact),
            F.col("day_of_week"),
            weekday_number(F.col("date_id")).cast(T.IntegerType()).alias("weekday_number"),
            *by,
        )
    raise ValueError(f"unknown grain {grain!r}")


# The shopping funnel, in order: the event types a session moves through.
FUNNEL_STEPS = ["add_to_cart", "begin_checkout", "add_shipping_info", "add_payment_info", "purchase"]


def funnel_conversion(cleaned: DataFrame, steps: list[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions and users reaching each funnel step, and step-to-step conversion.

    Over cleaned events with a session; a session is a distinct (user_id,
    ga_session_id) pair and reaches a step when it has an event of that type
    (exact text). Columns: step_number, step, sessions, users,
    share_of_first (sessions / sessions at step 1) and
    conversion_from_previous (sessions / sessions at the previous step).

    Events are reduced to one row per session with a flag for each step, then
    to one per user, so no task holds a session once for every step it reached.
    """
    reached = [f"__step_{k}" for k in range(len(steps))]
    per_session = (
        cleaned.where(F.col("ga_session_id").isNotNull() & F.col("type").isin(steps))
        .groupBy("user_id", "ga_session_id")
        .agg(*[F.bool_or(F.col("type") == F.lit(step)).alias(c) for c, step in zip(reached, steps)])
    )
    per_user = per_session.groupBy("user_id").agg(*[F.count_if(c).alias(c) for c in reached])
    known = F.col("user_id").isNotNull()
    totals = per_user.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in reached],
        *[F.count_if(known & (F.col(c) > 0)).alias(f"{c}_users") for c in reached],
    )
    rows = [
        F.struct(
            F.lit(k).alias("step_number"),
            F.lit(step).alias("step"),
            F.col(c).alias("sessions"),
            F.col(f"{c}_users").alias("users"),
        )
        for k, (c, step) in enumerate(zip(reached, steps), start=1)
    ]
    funnel = totals.select(F.inline(F.array(*rows)))
    by_step = Window.orderBy("step_number")
    first = F.first("sessions").over(by_step.rowsBetween(Window.unboundedPreceding, 0))
    previous = F.lag("sessions").over(by_step)
    return funnel.select(
        "step_number",
        "step",
        "sessions",
        "users",
        F.try_divide(F.col("sessions").cast("double"), first.cast("double")).alias("share_of_first"),
        F.try_divide(F.col("sessions").cast("double"), previous.cast("double")).alias("conversion_from_previous"),
    )
