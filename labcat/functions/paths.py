"""Object paths: names, stems, suffixes, roots and depths as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def suffix(name: Column) -> Column:
    """Text from the last '.' of a name, '' when it has none."""
    return F.when(F.instr(name, ".") > 0, F.concat(F.lit("."), F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def stem(name: Column) -> Column:
    """The name before its last '.' (the whole name when it has none)."""
    tail = F.substring_index(name, ".", -1)
    return F.when(F.instr(name, ".") > 0,
                  F.substring(name, F.lit(1), F.length(name) - F.length(tail) - 1)).otherwise(name)


def first_token(name: Column, sep: str = ".") -> Column:
    """The name before its first ``sep``."""
    return F.substring_index(name, sep, 1)


def scheme(path: Column) -> Column:
    return F.substring_index(path, "://", 1)


# Paths are full URIs, ``<scheme>://<bucket>/<key>``: split on '/' they give
# ``<scheme>:``, '', bucket, then the key segments. Splitting on one character
# and taking prefixes by count is much cheaper per row than regular
# expressions or replacements over billions of listing rows.

def _pieces(path: Column) -> Column:
    return F.size(F.split(path, "/"))


def bucket(path: Column) -> Column:
    return F.substring_index(F.substring_index(path, "/", 3), "/", -1)


def storage_root(path: Column) -> Column:
    """``<scheme>://<bucket>/<first key segment>``; a path without key segments is its own root."""
    return F.when(_pieces(path) >= 4, F.substring_index(path, "/", 4)).otherwise(path)


def key_segments(path: Column) -> Column:
    """Number of '/'-separated segments after ``<scheme>://<bucket>``."""
    return F.greatest(_pieces(path) - 3, F.lit(0)).cast("int")


def depth_below_root(path: Column) -> Column:
    """Number of '/'-separated segments after the storage root (0 for the root itself)."""
    return F.greatest(_pieces(path) - 4, F.lit(0)).cast("int")


def segment_count(path: Column) -> Column:
    return _pieces(path).cast("int")
