"""Sites of nearby requests, returning problems and outages on small rows made for the tests."""

from __future__ import annotations

import datetime as dt
import random

from civicmart.operators.outages import weekday_outages
from civicmart.plans import places
from civicmart.plans.staging import stage_requests
from tests.helpers import request_rows


def opened(key: str, x: object, y: object, agency: str = "DOT") -> dict:
    return {
        "unique_key": key, "agency": agency, "status": "Open", "created_date": "2025-05-01 00:00:00",
        "x_coordinate_state_plane": str(x), "y_coordinate_state_plane": str(y),
    }


def test_sites_equal_brute_force(spark):
    rng = random.Random(3)
    points = {f"k{n}": (rng.randrange(-2500, 2500), rng.randrange(2500) + rng.choice([0, 0.5]), rng.choice(["DOT", "DEP"])) for n in range(400)}
    points |= {f"crowd{n}": (9000 + n % 7, 9000, "DOT") for n in range(300)}  # many at nearly one point
    points |= {"edge1": (20000, 0, "DOT"), "edge2": (20300, 0, "DOT"), "edge3": (20600.01, 0, "DOT")}  # just within, just beyond
    site = {key: key for key in points}

    def head(key: str) -> str:
        while site[key] != key:
            key = site[key]
        return key

    for a, (ax, ay, who) in points.items():
        for b, (bx, by, other) in points.items():
            if who == other and (ax - bx) ** 2 + (ay - by) ** 2 <= 90000:
                first, second = sorted((head(a), head(b)))
                site[second] = first
    heads = {key: head(key) for key in points}
    sizes = {key: list(heads.values()).count(key) for key in set(heads.values())}
    odd = [opened("text", "n/a", 0), opened("none", "", 0), opened("nan", "NaN", 0)]
    frame = request_rows(spark, [opened(key, *place) for key, place in points.items()] + odd)
    got = {r["unique_key"]: (r["site_id"], r["site_requests"]) for r in places.nearby_open_requests(frame).collect()}
    assert got == {key: (name, sizes[name]) for key, name in heads.items()}
    assert got["edge1"] == got["edge2"] == ("edge1", 2) and got["edge3"] == ("edge3", 1)
    assert places.nearby_open_requests(frame.limit(0)).count() == 0


def test_problem_returns_within_thirty_days_of_closing(spark):
    def request(key: str, address: str, created: str, closed: str | None = None) -> dict:
        return {
            "unique_key": key, "agency": "DOT", "complaint_type": "Noise", "borough": "Queens", "incident_address": address,
            "status": "Closed" if closed else "Open", "created_date": created, "closed_date": closed,
        }

    rows = [
        request("same moment", "1 A st", "2025-01-01 00:00:00", "2025-02-01 00:00:00"), request("a", "1 A st", "2025-02-01 00:00:00"),
        request("last moment", "2 B st", "2025-01-01 00:00:00", "2025-02-01 12:00:00"), request("b", "2 b ST", "2025-03-03 12:00:00"),
        request("too late", "3 C st", "2025-01-01 00:00:00", "2025-02-01 12:00:00"), request("c", "3 C st", "2025-03-03 12:00:01"),
        request("twice", "4 D st", "2025-01-01 00:00:00", "2025-02-01 00:00:00"), request("d", "4 D st", "2025-02-02 00:00:00"), request("e", "4 D st", "2025-02-03 00:00:00"),
    ]
    (row,) = places.returning_problems(stage_requests(request_rows(spark, rows))).collect()
    assert tuple(row) == ("NOISE", "DOT", 4, 2, 50.0)


def test_outages_are_judged_by_weekday(spark):
    # 100 requests on working days and 9 on Sundays, for ten weeks; then a Monday with 69, a Tuesday with 70 and an empty Sunday.
    first = dt.date(2025, 1, 6)
    counts = {first + dt.timedelta(days=n): 9 if n % 7 == 6 else 100 for n in range(70)}
    counts |= {dt.date(2025, 3, 10): 69, dt.date(2025, 3, 11): 70, dt.date(2025, 3, 16): 0, dt.date(2025, 3, 12): 500}
    frame = spark.createDataFrame([("WEB", day) for day, n in counts.items() for _ in range(n)] + [(None, first)], "channel string, at date")
    got = {r["bucket_date"]: r for r in weekday_outages(frame, "channel", "at", "2025-03-10", "2025-03-16", "2025-01-06").collect()}
    assert {day for day, r in got.items() if r["is_outage"]} == {dt.date(2025, 3, 10)}
    assert len(got) == 7 and got[dt.date(2025, 3, 16)]["row_count"] == 0 and got[dt.date(2025, 3, 10)]["expected"] == 100.0
