"""An in-memory stand-in for the feed API, used as the injected fetcher in tests.

The records are made up for the test.  Page answers depend only on the request,
so every executor sees the same feed.
"""

from __future__ import annotations

import json
import re

RECORDS = [
    {
        "unique_key": f"{100000 + i}",
        "created_date": "2025-05-20T04:00:00.000",
        "updated_date": f"2025-05-21T01:{i // 60 % 60:02d}:{i % 60:02d}.000",
        "complaint_type": "Noise",
        "status": "Open",
        "borough": "BRONX",
        "latitude": 40.7,
        "longitude": -73.9,
    }
    for i in range(2001)
]
RECORDS[5]["latitude"] = "40.7"
del RECORDS[6]["borough"]
RECORDS[7]["vehicle_type"] = "Car"

_SEEN: set[str] = set()


def serve(url: str, params: dict[str, str], headers: dict[str, str]) -> tuple[int, str]:
    """Answer one page request; the first request for offset 1000 is rate limited."""
    if "$select" in params:
        newest = max((r["updated_date"] for r in _matching(params["$where"])), default=None)
        return 200, json.dumps([{"newest": newest}])
    offset, limit = int(params["$offset"]), int(params["$limit"])
    key = f"{params['$where']}|{offset}"
    if offset == 1000 and key not in _SEEN:
        _SEEN.add(key)
        return 429, json.dumps({"error": True, "message": "Too many requests"})
    rows = sorted(_matching(params["$where"]), key=lambda r: (r["updated_date"], r["unique_key"]))
    return 200, json.dumps(rows[offset : offset + limit])


def _matching(where: str) -> list[dict]:
    """The records within the bounds that a request states."""
    between = {"unique_key": ["", "~"], "updated_date": ["", "~"]}
    for name, sign, value in re.findall(r"(\w+) ([<>])=? '([^']*)'", where):
        between[name][sign == "<"] = value if name == "unique_key" or "." in value else f"{value}.000"
    keys, times = between["unique_key"], between["updated_date"]
    return [r for r in RECORDS if keys[0] <= r["unique_key"] < keys[1] and times[0] < r["updated_date"] <= times[1]]
