"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_utc(seconds: Column) -> Column:
    """Epoch seconds as a naive UTC timestamp (``timestamp_ntz``)."""
    return F.timestamp_add("SECOND", seconds, _epoch())


def utc_to_epoch(ts: Column) -> Column:
    """A naive UTC timestamp as epoch seconds."""
    return F.timestamp_diff("SECOND", _epoch(), ts.cast("timestamp_ntz"))


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
