"""Laws of the upsert, cursor and load flow, checked on the odd tables and built rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from civicmart.functions import load_number
from civicmart.operators.merge import loads_after, loads_up_to, merge_versions, upsert
from civicmart.sources.tables import read_request_loads
from tests.conftest import assert_same_rows, rows_of_spark
from tests.helpers import request_rows


@pytest.fixture(scope="module")
def odd_loads(spark, odd):
    return read_request_loads(spark, odd).cache()


def brute_force_merge(rows: list) -> set:
    """Winner per key by sorting in Python: updated_date, load number, row id."""
    from decimal import Decimal

    best = {}
    for r in rows:
        if r["unique_key"] is None:
            continue
        order = (r["updated_date"], Decimal(r["_load_id"]), r["_row_id"])
        if r["unique_key"] not in best or order > best[r["unique_key"]][0]:
            best[r["unique_key"]] = (order, r)
    return {tuple(v[1]) for v in best.values()}


def test_merge_equals_brute_force(odd_loads):
    got = {tuple(r) for r in merge_versions(odd_loads).collect()}
    assert got == brute_force_merge(odd_loads.collect())


@pytest.mark.parametrize("split", ["1735900000", "1740000000", "1747112400", "1800000000"])
def test_incremental_merge_equals_full_merge(odd_loads, split):
    target = merge_versions(loads_up_to(odd_loads, split))
    merged = upsert(target, loads_after(odd_loads, split))
    assert_same_rows(rows_of_spark(merged), rows_of_spark(merge_versions(odd_loads)))


def test_merging_a_batch_again_changes_nothing(odd_loads):
    once = merge_versions(odd_loads)
    twice = upsert(once, odd_loads.filter(load_number(F.col("_load_id")) > 1745000000))
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once))


def test_older_version_arriving_later_never_wins(spark):
    rows = request_rows(
        spark,
        [
            dict(unique_key="A", updated_date="2025-01-01 12:00:00", _load_id="100", _row_id="r1", status="new"),
            dict(unique_key="A", updated_date="2025-01-01 10:00:00", _load_id="200", _row_id="r2", status="old"),
            dict(unique_key="", updated_date="2025-01-01 10:00:00", _load_id="200", _row_id="r3", status="blank"),
            dict(unique_key=None, updated_date="2025-01-01 10:00:00", _load_id="200", _row_id="r4"),
        ],
    )
    out = {r["unique_key"]: r["status"] for r in merge_versions(rows).collect()}
    assert out == {"A": "new", "": "blank"}


def test_load_ids_compare_as_numbers(spark):
    rows = request_rows(
        spark,
        [
            dict(unique_key="A", updated_date="2025-01-01 12:00:00", _load_id="99.5", _row_id="z", status="low"),
            dict(unique_key="A", updated_date="2025-01-01 12:00:00", _load_id="100.25", _row_id="a", status="high"),
        ],
    )
    assert merge_versions(rows).first()["status"] == "high"
