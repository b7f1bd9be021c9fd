"""Runs that continue from the last one: pulls, the feed stream, and marts kept up to date load by load."""

from __future__ import annotations

import random

import pytest

from civicmart.operators.merge import merge_versions
from civicmart.plans import closing, kept_marts, marts
from civicmart.plans.lake import Lake
from civicmart.plans.staging import stage_requests
from civicmart.session import fresh_folder
from tests.helpers import request_rows

FEED = {"url": "https://feed.invalid/requests.json", "fetcher": "tests.feed_server:serve", "retry_pause_seconds": "0"}


@pytest.fixture
def lake(spark):
    return Lake(fresh_folder(spark, "continuing"))


def _landed(spark, loads: int) -> list:
    """Loads of changing requests, some without a key, given twice or older than what is known."""
    rng, landed = random.Random(9), []
    for load in range(1, loads + 1):
        rows = [
            {
                "unique_key": rng.choice([None, *"abcdefgh"]), "updated_date": f"2025-02-{rng.randrange(1, 28):02d} 00:00:00",
                "created_date": f"{rng.choice([2024, 2025])}-01-{rng.randrange(1, 12):02d} 03:00:00", "complaint_type": rng.choice(["Noise", "Heat ", None]),
                "borough": rng.choice(["BRONX", None]), "status": rng.choice(["Open", "Closed"]), "latitude": rng.choice([None, 40.5]),
                "_load_id": f"{load}.0", "_row_id": f"{load}-{i}",
            }
            for i in range(6)
        ]
        landed.append(request_rows(spark, rows + rows[:1]))
    return landed


def test_kept_marts_equal_a_rebuild_after_every_run(spark, lake):
    first, second, third, fourth = _landed(spark, 4)
    runs = [(first.unionByName(second), None), (third, first.unionByName(second)), (fourth, first.unionByName(second).unionByName(third))]
    for rows, before in runs:
        stored = None if before is None else merge_versions(before)
        for _ in range(2):  # running a load again changes nothing
            kept_marts.update_marts(lake, rows, stored)
        stg = stage_requests(merge_versions(rows if before is None else before.unionByName(rows)))
        for name, built in (("complaints_daily", marts.complaints_daily(stg)), ("pipeline_health", marts.feed_health(stg))):
            kept = kept_marts.read_mart(spark, lake, name).select(*built.columns)
            assert sorted(map(repr, kept.collect())) == sorted(map(repr, built.collect()))


def test_moving_medians_equal_sorted_hours(spark):
    rng = random.Random(1)
    days = [(rng.randrange(1, 29), rng.randrange(0, 60)) for _ in range(60)]
    rows = [
        {"unique_key": str(i), "created_date": f"2025-01-{day:02d} 00:00:00", "closed_date": f"2025-02-{1 + hours // 24:02d} {hours % 24:02d}:30:00", "status": "Closed", "complaint_type": "x"}
        for i, (day, hours) in enumerate(days)
    ]
    got = closing.resolution_trend(stage_requests(request_rows(spark, rows)), "2025-01-10", "2025-02-10", days=6)
    got = {r["window_end"].toordinal(): (r["resolved_requests"], r["median_hours"], r["p90_hours"]) for r in got.collect()}
    first = 739252  # the ordinal of 2025-01-01
    want = {}
    for end in range(first + 9, first + 41):
        hours = sorted((31 - day + 1) * 24 + after for day, after in days if end - 6 <= first + day - 1 <= end)
        if hours:
            want[end] = len(hours), hours[-(-len(hours) // 2) - 1], hours[-(-9 * len(hours) // 10) - 1]
    assert got == want
