"""Requests by the place they are about: how many addresses a problem touches, whether it comes back, and what lies close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import ratio_half_up, timestamp_literal
from civicmart.operators.components import connected_components
from civicmart.plans.marts import open_requests
from civicmart.plans.staging import stage_requests
from civicmart.schema import DEFAULT_AS_OF, MART_START

ADDRESS_WINDOWS = (7, 30, 90)
RETURN_DAYS = 30
NEARBY_FEET = 300


def affected_addresses(stg: DataFrame, last: str, start: str = MART_START) -> DataFrame:
    """Different addresses per complaint type over the last 7, 30 and 90 days, for every date from ``start`` through ``last``.

    An address counts in a window from the day of a request until the window has passed it or a later request takes
    over.  These stretches never overlap, so their beginnings and ends add up to exact distinct counts, and a request
    is read once, however many windows hold it.
    """
    longest = ADDRESS_WINDOWS[-1]
    rows = stg.filter((F.col("created_at") >= timestamp_literal(start)) & (F.col("address") != ""))
    place = ["complaint_type", F.upper("address").alias("address"), "borough"]
    days = rows.select(*place, F.to_date("created_at").alias("day")).distinct()
    later = F.lead("day").over(Window.partitionBy("complaint_type", "address", "borough").orderBy("day"))
    held = days.withColumn("later", later)
    begins = F.struct(F.col("day").alias("window_end"), *[F.lit(1).alias(f"addresses_{n}d") for n in ADDRESS_WINDOWS])
    ends = [
        F.struct(F.least(F.date_add("day", n), "later").alias("window_end"), *[F.lit(-1 if n == m else 0).alias(f"addresses_{m}d") for m in ADDRESS_WINDOWS])
        for n in ADDRESS_WINDOWS
    ]
    names = [f"addresses_{n}d" for n in ADDRESS_WINDOWS]
    steps = held.select("complaint_type", F.inline(F.array(begins, *ends)))
    calendar = rows.select("complaint_type").distinct().select(
        "complaint_type",
        F.explode(F.sequence(F.lit(start[:10]).cast("date"), F.lit(last).cast("date"))).alias("window_end"),
        *[F.lit(0).alias(name) for name in names],
    )
    daily = steps.unionByName(calendar).filter(F.col("window_end") <= F.lit(last).cast("date"))
    daily = daily.groupBy("complaint_type", "window_end").agg(*[F.sum(name).alias(name) for name in names])
    so_far = Window.partitionBy("complaint_type").orderBy("window_end")
    return daily.select("window_end", "complaint_type", *[F.sum(name).over(so_far).alias(name) for name in names]).filter(F.col(f"addresses_{longest}d") > 0)


# Reference SQL (DuckDB) over a staging relation ``{stg}``.
AFFECTED_ADDRESSES_SQL = """
WITH found AS (
  SELECT DISTINCT complaint_type, {{'address': upper(address), 'borough': borough}} AS place, CAST(created_at AS DATE) AS day
  FROM ({stg}) WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00' AND address <> '')
SELECT CAST(d AS DATE) AS window_end, complaint_type,
       count(DISTINCT place) FILTER (day > d - INTERVAL 7 DAY) AS addresses_7d,
       count(DISTINCT place) FILTER (day > d - INTERVAL 30 DAY) AS addresses_30d,
       count(DISTINCT place) AS addresses_90d
FROM generate_series(DATE '2025-01-01', DATE '{last}', INTERVAL 1 DAY) AS s(d)
JOIN found ON day <= d AND day > d - INTERVAL 90 DAY
GROUP BY ALL
"""


def returning_problems(stg: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = RETURN_DAYS) -> DataFrame:
    """How many closed requests saw the same complaint about the same address again within ``days``, per type and agency.

    Time is cut into periods of ``days``.  A request came back if its place's last request in the period of the
    closing is later than that, or the first one of the next period is early enough.  So two values per place and
    period answer for all pairs of requests, and a busy address costs no more than any other.
    """
    known = stg.filter(F.col("complaint_type").isNotNull() & F.col("borough").isNotNull() & (F.col("address") != ""))
    known = known.withColumn("address", F.upper("address"))
    place = ["complaint_type", "address", "borough", "period"]

    def period(at: str) -> Column:
        return F.floor(F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")) / days)

    again = F.make_dt_interval(days=F.lit(days))
    made = known.filter("created_at IS NOT NULL").withColumn("period", period("created_at")).groupBy(place).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    nothing = F.lit(None).cast("timestamp_ntz")
    looked_up = made.select(*place[:3], F.inline(F.array(
        F.struct("period", F.col("last").alias("last_here"), nothing.alias("first_next")),
        F.struct((F.col("period") - 1).alias("period"), nothing.alias("last_here"), F.col("first").alias("first_next")),
    ))).groupBy(place).agg(F.max("last_here").alias("last_here"), F.min("first_next").alias("first_next"))

    closed = known.filter(
        (F.col("status") == "CLOSED") & (F.col("closed_at") > F.col("created_at")) & (F.col("closed_at") <= timestamp_literal(as_of) - again)
    ).select("complaint_type", "address", "borough", "agency", "closed_at", period("closed_at").alias("period"))
    returned = (F.col("last_here") > F.col("closed_at")) | (F.col("first_next") <= F.col("closed_at") + again)
    return (
        closed.join(looked_up, place, "left")
        .groupBy("complaint_type", "agency")
        .agg(F.count("*").alias("closed_requests"), F.count_if(returned).alias("returned_requests"))
        .withColumn("returned_pct", ratio_half_up(F.col("returned_requests"), F.col("closed_requests"), 1, 100))
    )


# Reference SQL (DuckDB) over a staging relation ``{stg}``.
RETURNING_PROBLEMS_SQL = """
WITH known AS (
  SELECT *, upper(address) AS place FROM ({stg}) WHERE complaint_type IS NOT NULL AND borough IS NOT NULL AND address <> ''),
closed AS (
  SELECT *, EXISTS (
      SELECT 1 FROM known b WHERE b.complaint_type = a.complaint_type AND b.place = a.place AND b.borough = a.borough
      AND b.created_at > a.closed_at AND b.created_at <= a.closed_at + INTERVAL 30 DAY) AS returned
  FROM known a
  WHERE status = 'CLOSED' AND closed_at > created_at AND closed_at <= TIMESTAMP '{as_of}' - INTERVAL 30 DAY)
SELECT complaint_type, agency, count(*) AS closed_requests, count(*) FILTER (returned) AS returned_requests,
       (count(*) FILTER (returned) * 2000 + count(*)) // (2 * count(*)) / 10 AS returned_pct
FROM closed GROUP BY complaint_type, agency
"""


def _feet(name: str) -> Column:
    """A coordinate given as text; NULL where it is not a number."""
    number = F.when(F.col(name).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), F.trim(name).try_cast("double"))
    return F.when(F.abs(number) < 1e15, number)


def nearby_open_requests(requests: DataFrame, as_of: str = DEFAULT_AS_OF, feet: int = NEARBY_FEET) -> DataFrame:
    """Open requests of one agency grouped into sites: chains of requests at most ``feet`` apart.

    The map is cut into cells so small that all requests in one are neighbours.  Sites are then chains of cells, and
    two cells are linked if their closest requests are near enough.  Only a cell's outermost request on each line
    towards the other cell can be that, so requests are compared neither within a cell nor all with all between two.
    """
    x, y = "x_coordinate_state_plane", "y_coordinate_state_plane"
    located = open_requests(stage_requests(requests, x, y), as_of, also=[x, y]).select("unique_key", "agency", _feet(x).alias("x"), _feet(y).alias("y"))
    width = int(feet / 2**0.5)
    cell = ["agency", "column", "row"]
    placed = located.dropna(subset=["agency", "x", "y"]).withColumns(
        {"column": F.floor(F.col("x") / width), "row": F.floor(F.col("y") / width)}
    )

    # Towards a cell further right, the rightmost request of each height; towards one above, the topmost of each breadth.
    reach = range(-(feet // width) - 1, feet // width + 2)
    right = [(columns, rows) for columns in reach if columns > 0 for rows in reach]
    above = [(0, rows) for rows in reach if rows > 0]
    near = []
    for moving, fixed, steps in (("x", "y", right), ("y", "x", above)):
        outermost = placed.groupBy(*cell, fixed).agg(F.max(moving).alias("far"), F.min(moving).alias("near"))
        offsets = F.inline(F.array(*[F.struct(F.lit(c).alias("columns"), F.lit(r).alias("rows")) for c, r in steps]))
        reached = outermost.select(F.struct(*cell).alias("a"), "agency", "column", "row", "far", F.col(fixed).alias("line"), offsets).select(
            "a", "agency", (F.col("column") + F.col("columns")).alias("column"), (F.col("row") + F.col("rows")).alias("row"), "far", "line"
        )
        across = reached.join(outermost.select(*cell, "near", F.col(fixed).alias("other_line")), cell)
        apart = F.pow(F.col("near") - F.col("far"), 2) + F.pow(F.col("other_line") - F.col("line"), 2)
        near.append(across.filter(apart <= feet**2).select("a", F.struct(*cell).alias("b")).distinct())
    parts = connected_components(near[0].unionByName(near[1]))

    cells = placed.groupBy(F.struct(*cell).alias("node")).agg(F.min("unique_key").alias("least"), F.count("*").alias("n"))
    cells = cells.join(parts, "node", "left").withColumn("site", F.coalesce("component", "node"))
    sites = cells.groupBy("site").agg(F.min("least").alias("site_id"), F.sum("n").alias("site_requests"))
    named = cells.select("node", "site").join(sites, "site").select("node.*", "site_id", "site_requests")
    return placed.join(named, cell).select("unique_key", "agency", "site_id", "site_requests")


# Reference SQL (DuckDB) over the open backlog ``{open}`` and the merged requests ``{requests}``.
NEARBY_OPEN_REQUESTS_SQL = """
WITH RECURSIVE placed AS MATERIALIZED (
  SELECT unique_key, o.agency, TRY_CAST(x_coordinate_state_plane AS DOUBLE) AS x, TRY_CAST(y_coordinate_state_plane AS DOUBLE) AS y
  FROM ({open}) o JOIN ({requests}) r USING (unique_key)
  WHERE o.agency IS NOT NULL AND isfinite(x) AND isfinite(y)),
near AS MATERIALIZED (
  SELECT a.unique_key AS a, b.unique_key AS b FROM placed a JOIN placed b
  ON a.agency = b.agency AND b.x BETWEEN a.x - 300 AND a.x + 300 AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 90000),
reached(a, b) AS (
  SELECT a, b FROM near UNION SELECT r.a, n.b FROM reached r JOIN near n ON r.b = n.a)
SELECT a AS unique_key, agency, min(b) AS site_id, count(*) AS site_requests
FROM reached JOIN placed ON a = unique_key GROUP BY a, agency
"""
