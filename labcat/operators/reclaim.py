"""Superseded assets and the storage that deleting them would free."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.operators.files import objects_below
from labcat.session import write_and_read
from labcat.sources.objects import annotate_objects


def superseded_assets(candidates: DataFrame, picks: DataFrame, also_used: DataFrame, closure: DataFrame) -> DataFrame:
    """Candidates (session_id, kind, asset_id, created) older than their kind's pick, which nothing in use needs.

    In use are all picks, the assets of ``also_used`` and whatever these were
    made from (``closure``).
    """
    used = picks.select("asset_id").union(also_used.select("asset_id")).distinct()
    needed = used.union(closure.join(used, "asset_id", "left_semi").select("ancestor_id")).distinct()
    newest = picks.select("session_id", "kind", F.col("asset_id").alias("replaced_by"), F.col("created").alias("since"))
    older = F.struct("created", "asset_id") < F.struct(F.col("since").alias("created"), F.col("replaced_by").alias("asset_id"))
    return candidates.distinct().join(newest, ["session_id", "kind"]).where(older).join(needed, "asset_id", "left_anti").select(
        "session_id", "asset_id", "kind", "replaced_by")


def freed_bytes(superseded: DataFrame, roots: DataFrame, inventory: DataFrame) -> DataFrame:
    """Adds the ``bytes`` of files that lie below a superseded asset's root and below no remaining asset's.

    ``roots`` holds every catalogued asset's storage root (asset_id, root).
    Only files below superseded assets are held against the other roots.
    """
    gone = superseded.select("asset_id").distinct()
    of_gone = write_and_read(roots.join(gone, "asset_id", "left_semi"), "superseded-roots")
    files = write_and_read(objects_below(of_gone, inventory.where(~F.col("is_dir")), None, strip_trailing=False).dropDuplicates(
        ["root", "path"]), "superseded-files")
    shared = objects_below(roots.join(gone, "asset_id", "left_anti"), annotate_objects(
        files.select("path", "parent", "name", "is_dir", "size").dropDuplicates(["path"])), None, strip_trailing=False)
    per_root = files.join(shared.select("path").distinct(), "path", "left_anti").groupBy("root").agg(F.sum("size").alias("bytes"))
    sizes = of_gone.join(per_root, "root").select("asset_id", "bytes")
    return superseded.join(sizes, "asset_id", "left").select(*superseded.columns, F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))
