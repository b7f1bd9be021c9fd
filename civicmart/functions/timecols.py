"""Time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def timestamp_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal parsed from text, never shifted by the session zone."""
    return F.lit(text).cast("timestamp_ntz")


def whole_hours(start: Column, end: Column) -> Column:
    """Elapsed whole hours from ``start`` to ``end``, truncated toward zero."""
    elapsed = end - start  # the interval between zone-free timestamps knows no clock changes
    return (F.extract(F.lit("DAY"), elapsed) * 24 + F.extract(F.lit("HOUR"), elapsed)).cast("long")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end``."""
    elapsed = end - start
    days, hours, minutes, seconds = (F.extract(F.lit(unit), elapsed) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole_minutes = (days.cast("long") * 24 + hours) * 60 + minutes
    return whole_minutes * 60_000_000 + (seconds * 1_000_000).cast("long")


def week_start_sunday(d: Column) -> Column:
    """The latest Sunday on or before date ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def load_number(load_id: Column) -> Column:
    """A load id (epoch seconds as decimal text) as an exact decimal for ordering."""
    return load_id.cast("decimal(38,9)")


def epoch_text_to_timestamp(load_id: Column) -> Column:
    """Epoch seconds written as decimal text, as a UTC ``timestamp_ntz`` at microsecond precision."""
    micros = (load_number(load_id) * F.lit(1_000_000)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))
