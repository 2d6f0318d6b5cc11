"""The three marts stored as tables, kept current from appended facts.

Each mart has a state table of plain sums. A refresh sums only the facts of
batches that the state doesn't have yet and adds them to it. The state's and the
mart's versions name the last batch they include, so a refresh that stopped
halfway goes on where it was, and one without new facts changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import mean_half_up
from starmart.operators.combine import attach_one_row
from starmart.operators.marts import mart_facts
from starmart.plans.build import CUSTOMER_VIEW, LTV_VIEW, PRODUCT_VIEW
from starmart.schemas import MONEY_SUM
from starmart.sources.warehouse import Warehouse
from starmart.streaming.refresh import BATCH, FACTS, PROGRESS

#: Sessions that the customer mart has counted, by the refresh that added them.
SESSIONS = "customer_sessions"
KEYS = {CUSTOMER_VIEW: ["user_id", "country", "device"], PRODUCT_VIEW: ["category", "name", "brand"], LTV_VIEW: ["user_id", "lifetime_value"]}


class StoredMarts:
    """Marts of one warehouse run whose facts a stream appends to."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def refresh(self, anew: bool = False) -> dict[str, DataFrame]:
        """Store the marts over all finished batches; returns their rows by name.

        ``anew`` sums all facts again, as is needed after some were erased.
        """
        latest = self.warehouse.read_partitions(PROGRESS, BATCH).agg(F.max(BATCH)).first()[0]
        return {mart: self._refreshed(mart, latest, anew) for mart in KEYS}

    def _refreshed(self, mart: str, latest: int, anew: bool) -> DataFrame:
        wh, state = self.warehouse, f"{mart}_state"
        done = None if anew else wh.version(state)
        if done is None or done < latest:
            facts = wh.read_partitions(FACTS, BATCH).where(F.col(BATCH) <= latest)
            added = self._sums(mart, mart_facts(facts if done is None else facts.where(F.col(BATCH) > done)), done, latest)
            parts = added if done is None else added.unionByName(wh.current(state))
            sums = [F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in ("purchases", "revenue", "sessions")]
            wh.write_version(parts.groupBy(*KEYS[mart]).agg(*sums), state, latest)
        if anew or wh.version(mart) != latest:
            wh.write_version(self._columns(mart, wh.current(state)), mart, latest)
        return wh.current(mart)

    def _sums(self, mart: str, facts: DataFrame, done: int | None, latest: int) -> DataFrame:
        """Sums over new facts: the mart's keys, purchases, revenue, and sessions not counted before."""
        wh, keys = self.warehouse, KEYS[mart]
        if mart == PRODUCT_VIEW:
            facts = facts.select("item_id", "price_in_usd").join(wh.read("dim_item").select("item_id", *keys), "item_id")
        elif mart == LTV_VIEW:
            facts = facts.withColumnRenamed("ltv", "lifetime_value")
        revenue = F.sum("price_in_usd").cast(MONEY_SUM)
        sums = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("purchases"), revenue.alias("revenue"), F.lit(0).cast("long").alias("sessions"))
        if mart != CUSTOMER_VIEW:
            return sums
        session = [*keys, "ga_session_id"]
        found = facts.select(*session).distinct()
        if done is None:
            wh.create_partitioned(found.withColumn(BATCH, F.lit(latest)), SESSIONS, BATCH)
        else:
            before = wh.read_partitions(SESSIONS, BATCH).where(F.col(BATCH) <= done)
            same = reduce(lambda a, b: a & b, [found[c].eqNullSafe(before[c]) for c in session])
            wh.overwrite_partition(found.join(before, same, "left_anti"), SESSIONS, BATCH, latest)
        fresh = wh.read_partitions(SESSIONS, BATCH).where(F.col(BATCH) == latest)
        nothing = [F.lit(0).cast("long").alias("purchases"), F.lit(0).cast(MONEY_SUM).alias("revenue")]
        return sums.unionByName(fresh.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions")).select(*keys, *nothing, "sessions"))

    @staticmethod
    def _columns(mart: str, state: DataFrame) -> DataFrame:
        """The mart's own columns."""
        mean = mean_half_up("revenue", "purchases")
        revenue = F.col("revenue").alias("total_revenue")
        if mart == PRODUCT_VIEW:
            return state.select(*KEYS[mart], F.col("purchases").alias("purchase_count"), revenue, mean.alias("avg_item_price"))
        sessions = F.col("sessions" if mart == CUSTOMER_VIEW else "purchases").alias("total_sessions")
        return state.select(*KEYS[mart], sessions, revenue, mean.alias("avg_purchase_value"))


def refresh_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """What a refresh did to each mart: mart_name, rows and revenue before and after, changed_rows.

    changed_rows counts rows that equal no earlier row, nulls being equal.
    """

    def totals(df: DataFrame, when: str) -> DataFrame:
        revenue = F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY_SUM)
        return df.agg(F.count(F.lit(1)).alias(f"rows_{when}"), revenue.alias(f"revenue_{when}"))

    def row(mart: str) -> DataFrame:
        changed = after[mart].exceptAll(before[mart]).agg(F.count(F.lit(1)).alias("changed_rows"))
        joined = reduce(attach_one_row, [totals(before[mart], "before"), totals(after[mart], "after"), changed])
        return joined.select(F.lit(mart).alias("mart_name"), "rows_before", "revenue_before", "rows_after", "revenue_after", "changed_rows")

    return reduce(DataFrame.unionByName, map(row, after))
