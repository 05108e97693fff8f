"""Object-store inventory: one row per path with its storage root and depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.functions.paths import bucket, depth_below_root, scheme, storage_root

INVENTORY_COLUMNS = ["path", "scheme", "bucket", "root", "depth", "is_dir", "size"]


def annotate_objects(listing: DataFrame) -> DataFrame:
    """Every listing row with ``scheme``, ``bucket``, ``root`` and ``depth`` added (repeats kept).

    Consumers filter by root and depth first and drop repeated rows only
    after that, so the full listing is never shuffled just to deduplicate it.
    """
    p = F.col("path")
    return listing.select("path", scheme(p).alias("scheme"), bucket(p).alias("bucket"),
                          storage_root(p).alias("root"), depth_below_root(p).alias("depth"),
                          "is_dir", "size", "parent", "name")


def object_inventory(listing: DataFrame) -> DataFrame:
    """Distinct paths of a listing with ``scheme``, ``bucket``, ``root`` and ``depth`` added.

    ``root`` is ``<scheme>://<bucket>/<first key segment>``; ``depth`` counts
    the segments after it. ``parent`` and ``name`` are kept for joins.
    Paths compare exactly.
    """
    p = F.col("path")
    return (listing.dropDuplicates(["path"])
            .select("path", scheme(p).alias("scheme"), bucket(p).alias("bucket"),
                    storage_root(p).alias("root"), depth_below_root(p).alias("depth"),
                    "is_dir", "size", "parent", "name"))
