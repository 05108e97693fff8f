"""Probe insertion plans reshaped per session and probe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.config import DEFAULT_CONFIG, CatalogConfig
from labcat.functions.keys import with_session_key

LETTERS = "ABCDEF"


def probe_insertions(sessions: DataFrame, targeting: DataFrame, cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per probe letter of each ephys session's first targeting row of the same subject and date."""
    t = with_session_key(targeting, "session", prefix="k_").where(F.col("k_reason").isNull())
    probes = [F.col(f"probe_{x.lower()}") for x in LETTERS]
    first = (t.groupBy(F.col("k_subject").alias("subject"), F.col("k_session_date").alias("session_date"))
             .agg(F.min_by(F.struct("day", "implant", *probes), F.col("row_id")).alias("t")))
    eph = sessions.where("is_ephys").select("session_id", "subject", "session_date")
    j = eph.join(first, ["subject", "session_date"], "left")
    items = F.when(F.col("t").isNotNull(), F.array(*[
        F.struct(F.lit(x).alias("letter"), F.col(f"t.probe_{x.lower()}").alias("hole")) for x in LETTERS]))
    drawings = F.create_map(*[x for k, v in cfg.implant_drawings for x in (F.lit(k), F.lit(v))])
    rows = j.select("session_id", F.col("t.day").alias("day"), F.col("t.implant").alias("implant"),
                    F.explode_outer(items).alias("p"))
    drawing = F.try_element_at(drawings, F.col("implant"))
    return rows.select(
        "session_id", F.col("p.letter").alias("letter"),
        F.when(F.col("p.hole") != "", F.col("p.hole")).alias("hole"),
        "day", "implant", drawing.alias("drawing_id"),
        F.when(F.col("p").isNull(), F.lit("no_targeting"))
        .when(drawing.isNull(), F.lit("unknown_implant")).alias("reason"))


def probe_status(sessions: DataFrame, insertions: DataFrame, options: DataFrame, raw_files: DataFrame,
                 sorted_files: DataFrame, annotated: DataFrame) -> DataFrame:
    """Every ephys session's probes A to F: hole, whether to skip, and whether recorded, sorted and annotated.

    ``raw_files`` and ``sorted_files`` are names of files by session_id, and
    ``annotated`` holds probe letters by session_id. What is not known of a
    probe is false, its hole null.
    """
    letters = F.array(*[F.lit(x) for x in LETTERS])

    def marks(rows: DataFrame, kind: str, test) -> DataFrame:
        return rows.select("session_id", F.explode(F.filter(letters, test)).alias("probe"), F.lit(kind).alias("kind"))

    recorded = lambda letter: F.col("name").contains(F.concat(F.lit("Probe"), letter, F.lit("-AP")))
    found = (marks(options.where("option = 'probe_letters_to_skip'"), "skip", lambda x: F.col("value").contains(x))
             .union(marks(raw_files.where(F.col("name").endswith(".zarr")), "recorded", recorded))
             .union(marks(sorted_files, "sorted", recorded))
             .union(annotated.select("session_id", "probe", F.lit("annotated"))))
    flags = {"to_skip": "skip", "is_recorded": "recorded", "is_sorted": "sorted", "is_annotated": "annotated"}
    flags_of = found.groupBy("session_id", "probe").agg(*[F.bool_or(F.col("kind") == kind).alias(c) for c, kind in flags.items()])
    holes = insertions.where("letter is not null").select("session_id", F.col("letter").alias("probe"), "hole")
    return (sessions.where("is_ephys").select("session_id", F.explode(letters).alias("probe"))
            .join(holes, ["session_id", "probe"], "left").join(flags_of, ["session_id", "probe"], "left")
            .select("session_id", "probe", "hole", *[F.coalesce(c, F.lit(False)).alias(c) for c in flags]))
