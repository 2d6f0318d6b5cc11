"""Events stored by day: pruned lookups, merged files and replays; feed rows are invented."""

import re
import uuid

from starmart import schemas
from starmart.plans.build import StarBuild
from starmart.sources.warehouse import Warehouse
from starmart.streaming.refresh import EVENTS, StarRefresh
from tests.fixture_rows import EVENTS as FIRST
from tests.fixture_rows import feed_rows, sources


def _rows(df):
    return sorted(map(str, df.select("event_id", "feed_seq", *schemas.EVENT_COLUMNS).collect()))


def _start(spark, **options):
    wh = Warehouse(spark, database=f"days_test_{uuid.uuid4().hex[:8]}")
    undated = ("1", "103", "US", "desktop", "add_to_cart", "10", None)
    return StarRefresh.initialize(StarBuild(sources(spark, events=[*FIRST, undated]), wh), clean=True, **options)


def test_days_are_merged_and_replays_add_nothing(spark):
    refresh, plain = _start(spark, by_day=True), _start(spark)
    late = (50, 9, "5", "501", "US", "desktop", "add_to_cart", "10", None)
    repeat = (51, 9, *feed_rows()[0][2:])
    batches = [spark.createDataFrame([row], schemas.EVENT_FEED) for row in [*feed_rows(), late, repeat]]
    for k, batch in enumerate(batches):
        refresh.process_batch(batch, k)
        plain.process_batch(batch, k)
    days = refresh.by_day
    expected = _rows(refresh.table(EVENTS))
    assert _rows(days.rows()) == expected == _rows(plain.table(EVENTS))

    report = {r.event_day and str(r.event_day): tuple(r)[1:] for r in days.merge().collect()}
    assert report[None] == (2, 1, 2, 1)
    assert report["2021-02-01"] == (2, 2, 2, 1)
    assert all(r[3] == 1 for r in report.values())
    assert _rows(days.rows()) == expected

    refresh.process_batch(batches[1], 1)
    refresh.process_batch(batches[4], 4)
    assert _rows(days.rows()) == expected
    assert all(r.files_before == r.files_after for r in days.merge().collect())
    assert _rows(days.rows()) == expected
