"""Asset provenance followed to every ancestor, breadth first, as repeated joins."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.session import scratch_path, write_and_read


def provenance_edges(assets: DataFrame) -> DataFrame:
    """Distinct ``(asset_id, parent_id)`` edges of distinct assets; parents need not be catalogued."""
    return (assets.dropDuplicates(["asset_id"]).where(F.size("provenance") > 0)
            .select("asset_id", F.explode("provenance").alias("parent_id"))
            .where(F.col("parent_id").isNotNull()).distinct())


def lineage_closure(assets: DataFrame) -> DataFrame:
    """Every ``(asset_id, ancestor_id)`` reachable by provenance edges with the fewest hops.

    Each round joins the newest pairs to the edges and keeps pairs not seen
    before; pairs are finite, so the rounds end, also on a cycle. Every
    round writes its new pairs only, and all rounds are read together.
    ``root_ancestor``: the ancestor has no provenance of its own or is not
    in the catalog.
    """
    edges = write_and_read(provenance_edges(assets), "lineage-edges")
    read, rounds = assets.sparkSession.read.parquet, [scratch_path(assets.sparkSession, "lineage")]
    edges.select("asset_id", F.col("parent_id").alias("ancestor_id"), F.lit(1).alias("hops")).write.parquet(rounds[0])
    seen = frontier = read(*rounds)
    for n in count(2):
        step = (frontier.join(edges, frontier.ancestor_id == edges.asset_id, "inner")
                .select(frontier.asset_id, edges.parent_id.alias("ancestor_id"))
                .distinct()
                .join(seen.select("asset_id", "ancestor_id"), ["asset_id", "ancestor_id"], "left_anti")
                .withColumn("hops", F.lit(n)))
        rounds.append(scratch_path(assets.sparkSession, "lineage"))
        step.write.parquet(rounds[-1])
        frontier, seen = read(rounds[-1]), read(*rounds)
        if frontier.isEmpty():
            break
    parents = edges.select(F.col("asset_id").alias("ancestor_id")).distinct().withColumn("has_parents", F.lit(True))
    return (seen.join(parents, "ancestor_id", "left")
            .select("asset_id", "ancestor_id", F.col("hops").cast("int"),
                    F.col("has_parents").isNull().alias("root_ancestor")))


def orphan_results(classes: DataFrame, assets: DataFrame, closure: DataFrame) -> DataFrame:
    """Derived assets that no catalogued raw asset is an ancestor of, with what is broken.

    ``classes`` are the distinct assets with their class flags and
    ``closure`` is :func:`lineage_closure`'s result.
    """
    stored = assets.dropDuplicates(["asset_id"]).select(
        "asset_id", "created", F.filter(F.coalesce("provenance", F.array().cast("array<string>")),
                                        lambda parent: parent.isNotNull()).alias("parents"),
        (F.try_element_at("custom_metadata", F.lit("data level")) == "derived data").alias("is_derived"))
    derived = classes.join(stored, "asset_id").where(
        ~F.col("is_raw") & (F.col("is_sorted") | F.col("is_result") | F.coalesce("is_derived", F.lit(False))))
    raw = classes.where("is_raw").select(F.col("asset_id").alias("ancestor_id"))
    rooted = closure.join(raw, "ancestor_id", "left_semi").select("asset_id").distinct()
    known = closure.where("hops = 1").join(classes.select(F.col("asset_id").alias("ancestor_id")), "ancestor_id",
                                           "left_semi").select("asset_id").distinct().withColumn("known", F.lit(True))
    return derived.join(rooted, "asset_id", "left_anti").join(known, "asset_id", "left").select(
        "asset_id", "name", "created", F.when(F.size("parents") == 0, "no_provenance")
        .when(F.col("known").isNull(), "unknown_parents").otherwise("no_raw_ancestor").alias("reason"))


def outdated_results(outputs: DataFrame, matches: DataFrame, raw_pick: DataFrame, closure: DataFrame) -> DataFrame:
    """Chosen outputs (session_id, process, asset_id) made from a raw upload that is no longer the session's own.

    ``matches`` holds each session's assets with ``is_raw`` and ``created``.
    """
    sources = matches.where("is_raw").select("session_id", F.col("asset_id").alias("ancestor_id"), "created").distinct()
    made = outputs.join(closure.select("asset_id", "ancestor_id"), "asset_id").join(sources, ["session_id", "ancestor_id"])
    picked = raw_pick.select("session_id", F.col("asset_id").alias("raw_asset_id"))
    return made.join(picked, "session_id").groupBy("session_id", "process", "asset_id", "raw_asset_id").agg(
        F.max(F.struct("created", "ancestor_id"))["ancestor_id"].alias("source_asset_id"),
        F.bool_or(F.col("ancestor_id") == F.col("raw_asset_id")).alias("current")).where("not current").select(
        "session_id", "process", "asset_id", "source_asset_id", "raw_asset_id")
