"""Builders of small request rows for tests."""

from __future__ import annotations

import datetime as dt

from civicmart.schema import REQUESTS_SCHEMA


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def request_rows(spark, rows: list[dict]):
    """A requests DataFrame with the full landed schema; missing fields are NULL."""
    names = REQUESTS_SCHEMA.fieldNames()
    timestamp_fields = {f.name for f in REQUESTS_SCHEMA.fields if f.dataType.typeName() == "timestamp_ntz"}
    data = []
    for r in rows:
        data.append(
            tuple(ts(r.get(n)) if n in timestamp_fields and isinstance(r.get(n), str) else r.get(n) for n in names)
        )
    return spark.createDataFrame(data, REQUESTS_SCHEMA)


def request_versions(spark, count: int):
    """``count`` feed rows made up for the test: three versions of each request, in three loads, a second apart."""
    start = dt.datetime(2025, 1, 1)
    versions = [
        {"unique_key": f"{i // 3}", "updated_date": f"{start + dt.timedelta(seconds=i)}", "_load_id": f"{i % 3}", "_row_id": f"{i}"}
        for i in range(count)
    ]
    return request_rows(spark, versions)
