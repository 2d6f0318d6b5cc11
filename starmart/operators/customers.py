"""Visits, buyer scores and left carts: whom to contact, and about what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import integer_id
from starmart.operators.analytics import FUNNEL_STEPS
from starmart.operators.combine import attach_one_row
from starmart.operators.marts import mart_facts
from starmart.operators.quantiles import running_counts
from starmart.schemas import MONEY_SUM

#: Scores run from 1 to SCORES, the best.
SCORES = 5


def sessions(cleaned: DataFrame, dim_users: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per visit of a known user, with its furthest funnel step and what it bought.

    A visit is a (user_id, ga_session_id), both as integers; events without
    either are left out. Country and device are those of the latest event: null
    dates rank lowest, ties go to the highest event_id.
    Columns: user_id, ga_session_id, country, device, started_at, ended_at,
    events, furthest_step, purchases, revenue.
    """
    visit = ["user_id", "ga_session_id"]
    steps = F.array(*map(F.lit, FUNNEL_STEPS))
    events = cleaned.select(*[integer_id(c).alias(c) for c in visit], "date", "event_id", "country", "device", F.array_position(steps, F.col("type")).alias("step"))
    visits = events.where(F.col("user_id").isNotNull() & F.col("ga_session_id").isNotNull()).groupBy(*visit).agg(
        F.max(F.struct("date", "event_id", "country", "device")).alias("latest"),
        F.min("date").alias("started_at"),
        F.max("date").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.max("step").alias("step"),
    )
    sales = mart_facts(fact).groupBy(*visit).agg(F.count(F.lit(1)).alias("purchases"), F.sum("price_in_usd").alias("revenue"))
    known = visits.join(dim_users.select("user_id"), "user_id", "left_semi").join(sales, visit, "left")
    return known.select(
        *visit, "latest.country", "latest.device", "started_at", "ended_at", "events",
        F.when(F.col("step") > 0, F.element_at(steps, F.col("step").cast("int"))).alias("furthest_step"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Buyers scored from 1 to 5 on how recently, how often and for how much they bought.

    A score is 1 + floor(5 * b / n), where b of the n buyers have a strictly
    worse value, so equal values share a score. It only rises where b reaches
    the next fifth of n: those values are found from running counts, and
    every buyer is compared with them. Facts without a session or a date don't count.
    Columns: user_id, recency_days, sessions, revenue, recency_score,
    frequency_score, revenue_score.
    """
    dated = mart_facts(fact).where(F.col("date_id").isNotNull())
    per_visit = dated.groupBy("user_id", "ga_session_id").agg(F.max(F.to_date("date_id")).alias("day"), F.sum("price_in_usd").alias("revenue"))
    buyers = per_visit.groupBy("user_id").agg(F.max("day").alias("day"), F.count(F.lit(1)).alias("sessions"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    measures = {
        "recency_score": F.unix_date("day").cast("long"),
        "frequency_score": F.col("sessions"),
        "revenue_score": (F.col("revenue") * 100).cast("long"),
    }
    long = buyers.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()])).alias("m")).select("m.*")
    counts = running_counts(long, "measure", "value")
    steps = [
        F.min(F.when((F.col("g") == m) & (SCORES * F.col("below") >= k * F.col("total")), F.col("v"))).alias(f"{m}_{k}")
        for m in measures for k in range(1, SCORES)
    ]
    last_day = buyers.agg(F.max("day").alias("last_day"))
    scored = attach_one_row(buyers, attach_one_row(counts.agg(*steps), last_day))

    def score(measure: str):
        reached = [F.coalesce((measures[measure] >= F.col(f"{measure}_{k}")).cast("int"), F.lit(0)) for k in range(1, SCORES)]
        return sum(reached, F.lit(1)).alias(measure)

    return scored.select("user_id", F.date_diff("last_day", "day").alias("recency_days"), "sessions", "revenue", *map(score, measures))


def abandoned_carts(cleaned: DataFrame, dim_users: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Items that a user put into the cart and hasn't bought since.

    A purchase in the same second as the last addition counts as bought since.
    Columns: user_id, item_id, last_added, name, category, price_in_usd.
    """
    events = cleaned.where(F.col("type").isin("add_to_cart", "purchase")).select(integer_id("user_id").alias("user_id"), integer_id("item_id").alias("item_id"), "type", "date")

    def last(event_type: str):
        return F.max(F.when(F.col("type") == event_type, F.col("date")))

    pairs = events.groupBy("user_id", "item_id").agg(last("add_to_cart").alias("last_added"), last("purchase").alias("last_bought"))
    left = pairs.where(F.col("last_added").isNotNull() & (F.col("last_bought").isNull() | (F.col("last_bought") < F.col("last_added"))))
    known = left.join(dim_users.select("user_id"), "user_id", "left_semi")
    return known.join(dim_item, "item_id").select("user_id", "item_id", "last_added", "name", "category", "price_in_usd")
