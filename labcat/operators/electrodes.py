"""Recording sites of probes: loaded under their table's rules, listed with their probes, summed by brain region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SITE = ["session_id", "group_name", "channel_index"]


def check_electrodes(electrodes: DataFrame, groups: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct electrode rows with their defaults filled in and the first rule that they break, if any.

    ``bad_channel``: channels count from 1. ``no_group``: the site's probe is
    not declared for its session; only probes of known sessions whose name
    starts with "probe" are valid. ``repeated_key``: other values exist for
    the same channel; all of them are set aside, as nothing says which came
    first. A missing channel breaks no rule.
    """
    rows = electrodes.distinct()
    declared = (groups.where(F.lower("name").startswith("probe")).select("session_id", F.col("name").alias("group_name"))
                .distinct().join(sessions.select("session_id"), "session_id", "left_semi")
                .withColumn("declared", F.lit(True)))
    repeated = (rows.where(F.col("channel_index").isNotNull()).groupBy(*SITE).count().where("count > 1")
                .select(*SITE, F.lit(True).alias("repeated")))
    checked = rows.join(declared, ["session_id", "group_name"], "left").join(repeated, SITE, "left")
    return checked.select(
        *SITE, F.col("channel_index").alias("id"), "x", "y", "z", "imp",
        F.coalesce("location", F.lit("")).alias("location"), "filtering",
        F.coalesce("reference", F.lit("tip")).alias("reference"),
        F.when(F.col("channel_index") < 1, "bad_channel").when(F.col("declared").isNull(), "no_group")
        .when(F.col("repeated"), "repeated_key").alias("reason"))


def write_electrode_tables(checked: DataFrame, folder: str) -> None:
    """Writes the sites that break no rule as ``electrodes`` and the others as ``electrodes_set_aside``."""
    checked.where("reason is null").drop("reason").write.parquet(f"{folder}/electrodes")
    checked.where("reason is not null").write.parquet(f"{folder}/electrodes_set_aside")


def electrode_view(electrodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Coordinates and region of every loaded site, with its probe's name, device and places of insertion.

    A probe that is declared more than once gives each site one row with all
    the places.
    """
    probes = groups.groupBy("session_id", F.col("name").alias("group_name")).agg(
        F.max("device").alias("device"), F.array_sort(F.collect_set("location")).alias("insertions"))
    return electrodes.join(probes, ["session_id", "group_name"]).select(
        "session_id", "group_name", "id", "x", "y", "z", "location", "device", "insertions")


def region_coverage(electrodes: DataFrame, sessions: DataFrame, sorted_sessions: DataFrame) -> DataFrame:
    """Loaded sites, probes, sessions, subjects and spike-sorted sessions of every brain region.

    Sites are counted per probe first, so a region that most sites lie in
    reaches the final counts as one row for each of its probes.
    """
    probes = electrodes.where("location != ''").groupBy("location", "session_id", "group_name").agg(F.count("*").alias("n"))
    done = sorted_sessions.select("session_id", F.col("session_id").alias("sorted_id")).distinct()
    known = sessions.select("session_id", "subject").join(done, "session_id", "left")
    return probes.join(known, "session_id").groupBy("location").agg(
        F.sum("n").alias("electrodes"), F.count("*").alias("probes"), F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("subject").alias("subjects"), F.count_distinct("sorted_id").alias("sorted_sessions"))
