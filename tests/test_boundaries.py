"""Boundary cases of the marts, reports and checks, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from civicmart.operators.anomalies import volume_anomalies
from civicmart.operators.checks import CheckSpec, evaluate
from civicmart.operators.freshness import source_freshness
from civicmart.plans import marts, reports
from civicmart.plans.staging import stage_requests
from tests.helpers import request_rows

AS_OF = "2025-05-21 05:00:00"


def stg(spark, rows):
    return stage_requests(request_rows(spark, rows))


def test_whole_hours_and_resolution_filters(spark):
    rows = [
        # 10:59 to 11:01 is 0 whole hours and still counts
        dict(unique_key="a", created_date="2025-03-01 10:59:00", closed_date="2025-03-01 11:01:00", status="Closed"),
        # equal timestamps are dropped
        dict(unique_key="b", created_date="2025-03-01 10:00:00", closed_date="2025-03-01 10:00:00", status="Closed"),
        # one second under 8,760 h gives 8,759
        dict(unique_key="c", created_date="2025-03-02 00:00:00", closed_date="2026-03-02 00:00:00", status="CLOSED"),
        # exactly 8,760 h is dropped (2025 has 365 days)
        dict(unique_key="d", created_date="2025-03-03 00:00:00", closed_date="2026-03-03 00:00:00", status="CLOSED"),
        # closed before created is dropped; open status is dropped
        dict(unique_key="e", created_date="2025-03-04 00:00:00", closed_date="2025-03-03 00:00:00", status="CLOSED"),
        dict(unique_key="f", created_date="2025-03-04 00:00:00", closed_date="2025-03-05 00:00:00", status="Open"),
    ]
    rows[2]["closed_date"] = "2026-03-01 23:59:59"
    out = {r["complaint_date"]: r for r in marts.resolution_time(stg(spark, rows)).collect()}
    assert out[dt.date(2025, 3, 1)]["min_hours_to_close"] == 0
    assert out[dt.date(2025, 3, 1)]["resolved_requests"] == 1
    assert out[dt.date(2025, 3, 2)]["max_hours_to_close"] == 8759
    assert set(out) == {dt.date(2025, 3, 1), dt.date(2025, 3, 2)}


def test_resolution_statistics_of_one_group(spark):
    hours = [1, 2, 10, 20]
    rows = [
        dict(
            unique_key=str(i),
            created_date="2025-03-01 00:00:00",
            closed_date=(dt.datetime(2025, 3, 1) + dt.timedelta(hours=h, minutes=30)).isoformat(sep=" "),
            status="Closed",
            complaint_type="Noise",
        )
        for i, h in enumerate(hours)
    ]
    (r,) = marts.resolution_time(stg(spark, rows)).collect()
    assert (r["avg_hours_to_close"], r["median_hours_to_close"], r["p90_hours_to_close"]) == (8.3, 2.0, 20.0)
    assert (r["min_hours_to_close"], r["max_hours_to_close"]) == (1, 20)


def test_age_buckets_and_overdue(spark):
    ages = [-5, 23, 24, 71, 72, 167, 168, 719, 720, 2159, 2160]
    now = dt.datetime.fromisoformat(AS_OF)
    rows = [
        dict(
            unique_key=f"k{a}",
            created_date=(now - dt.timedelta(hours=a)).isoformat(sep=" "),
            status="Open",
            due_date=AS_OF if a == 23 else None,
        )
        for a in ages
    ]
    out = {
        r["unique_key"]: r
        for r in marts.open_requests(stg(spark, rows), AS_OF, start="2024-01-01 00:00:00").collect()
    }
    labels = ["< 1 day", "1–3 days", "3–7 days", "1–4 weeks", "1–3 months", "3+ months"]
    expected = [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5]
    assert [out[f"k{a}"]["age_bucket"] for a in ages] == [labels[i] for i in expected]
    assert out["k-5"]["age_hours"] == -5
    assert not any(r["is_overdue"] for r in out.values())


def test_feed_health_rolling_rows(spark):
    rows = []
    for day, count in [(1, 1), (2, 2), (4, 6)]:
        for i in range(count):
            rows.append(dict(unique_key=f"{day}-{i}", created_date=f"2025-01-0{day} 08:00:00", complaint_type="X"))
    out = marts.feed_health(stg(spark, rows)).collect()
    out = sorted(out, key=lambda r: r["complaint_date"])
    assert [r["prev_day_row_count"] for r in out] == [None, 1, 2]
    assert [r["row_count_7d_avg"] for r in out] == [1.0, 2.0, 3.0]
    assert [r["deviation_from_avg_pct"] for r in out] == [0.0, 33.33, 100.0]
    # every row here has a NULL latitude and borough
    assert [r["missing_lat_pct"] for r in out] == [100.0, 100.0, 100.0]
    assert [r["unspecified_borough_count"] for r in out] == [1, 2, 6]


def test_kpis_average_groups_not_requests(spark):
    rows = [dict(unique_key=f"c{i}", created_date="2025-05-10 08:00:00", status="Closed") for i in range(9)]
    rows.append(dict(unique_key="o", created_date="2025-05-10 08:00:00", status="Open"))
    (k,) = reports.kpis(marts.complaints_daily(stg(spark, rows)), AS_OF).collect()
    assert k["avg_close_rate"] == 50.0
    assert (k["total_30d"], k["open_30d"], k["last_updated"]) == (10, 1, dt.date(2025, 5, 10))


def test_kpis_empty_input_gives_one_null_row(spark):
    rows = [dict(unique_key="x", created_date="2025-01-10 08:00:00", status="Closed")]
    (k,) = reports.kpis(marts.complaints_daily(stg(spark, rows)), AS_OF).collect()
    assert tuple(k) == (None, None, None, None)


def test_weeks_start_on_sunday(spark):
    rows = [
        dict(unique_key=str(i), created_date=f"{d} 08:00:00", complaint_type="X")
        for i, d in enumerate(["2025-03-01", "2025-03-02", "2025-03-08"])
    ]
    out = reports.weekly_trend(marts.complaints_daily(stg(spark, rows)), "2025-03-10 05:00:00").collect()
    assert {(r["week"], r["requests"]) for r in out} == {(dt.date(2025, 2, 23), 1), (dt.date(2025, 3, 2), 2)}


def test_rounding_ties_go_away_from_zero(spark):
    # 1 of 8 missing latitude is 12.5%; 1 of 200 is 0.5%; 1 of 3 is 33.33%
    rows = []
    for day, n in [(1, 8), (2, 200), (3, 3)]:
        for i in range(n):
            rows.append(
                dict(unique_key=f"{day}-{i}", created_date=f"2025-01-0{day} 08:00:00", latitude=None if i == 0 else 40.7)
            )
    out = sorted(marts.feed_health(stg(spark, rows)).collect(), key=lambda r: r["complaint_date"])
    assert [r["missing_lat_pct"] for r in out] == [12.5, 0.5, 33.33]


@pytest.mark.parametrize(
    "age,status",
    [("25:00:00", "pass"), ("25:00:01", "warn"), ("48:00:00", "warn"), ("48:00:01", "error")],
)
def test_freshness_grades(spark, age, status):
    h, m, s = (int(x) for x in age.split(":"))
    newest = dt.datetime.fromisoformat(AS_OF) - dt.timedelta(hours=h, minutes=m, seconds=s)
    df = request_rows(spark, [dict(unique_key="a", updated_date=newest.isoformat(sep=" "))])
    (r,) = source_freshness(df, AS_OF).collect()
    assert r["status"] == status
    assert r["age_seconds"] == h * 3600 + m * 60 + s


def test_freshness_of_empty_table_is_error(spark):
    df = request_rows(spark, [dict(unique_key=None, updated_date="2025-05-21 04:00:00")])
    (r,) = source_freshness(df, AS_OF).collect()
    assert (r["max_updated_date"], r["age_seconds"], r["status"]) == (None, None, "error")


def test_between_with_mostly(spark):
    def run(in_range):
        values = [None] * 5 + [1.0] * in_range + [99.0] * (10 - in_range)
        df = spark.createDataFrame([(v,) for v in values], "x double")
        spec = CheckSpec(1, "t", "m", "x", "between", min_value="0", max_value="10", mostly=0.9)
        (r,) = evaluate({"m": df}, [spec], AS_OF).collect()
        return r["failures"], r["status"]

    assert run(9) == (1, "pass")
    assert run(8) == (2, "fail")


def test_volume_score_of_a_dropped_day(spark):
    rows = []
    for d in range(13):
        day = dt.date(2025, 5, 1) + dt.timedelta(days=d)
        rows += [(dt.datetime.combine(day, dt.time(9)),)] * 100
    df = spark.createDataFrame(rows, "created_at timestamp_ntz")
    out = sorted(volume_anomalies(df, "created_at", "2025-05-15 05:00:00").collect(), key=lambda r: r["bucket_date"])
    assert out[0]["z_score"] is None and out[1]["z_score"] == 0.0
    assert round(out[-1]["z_score"], 3) == -3.474 and out[-1]["is_anomalous"]
    assert out[-1]["row_count"] == 0


def test_volume_score_of_equal_days(spark):
    rows = []
    for d in range(14):
        day = dt.date(2025, 5, 1) + dt.timedelta(days=d)
        rows += [(dt.datetime.combine(day, dt.time(9)),)] * 5
    df = spark.createDataFrame(rows, "created_at timestamp_ntz")
    out = volume_anomalies(df, "created_at", "2025-05-15 05:00:00").collect()
    assert all(r["z_score"] in (None, 0.0) for r in out) and not any(r["is_anomalous"] for r in out)
