"""Asset catalog operators: keys, classes, locations, acquisition numbering and picks.

An asset is a named folder in object storage. Raw assets are named by their
acquisition (``ecephys_<subject>_<yyyy-MM-dd>_<HH-mm-ss>``); derived assets
append a process and a time stamp. Everything here is keyed by the parsed
acquisition so that matching assets to sessions is an equi-join, never a
prefix scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcat.config import DEFAULT_CONFIG, CatalogConfig
from labcat.functions.keys import acquisition_id, parse_acquisition, print_session_id


def distinct_assets(data_assets: DataFrame) -> DataFrame:
    """One row per asset id; repeated catalog rows are identical copies."""
    return data_assets.dropDuplicates(["asset_id"])


def asset_class_columns(df: DataFrame) -> DataFrame:
    """Adds ``is_sorted``, ``is_raw`` and ``is_result``; null tags or metadata count as empty."""
    is_sorted = F.coalesce(F.col("name").contains("ecephys") & F.col("name").contains("sorted"), F.lit(False))
    raw_meta = F.coalesce(F.try_element_at("custom_metadata", F.lit("data level")) == "raw data", F.lit(False))
    raw_tag = F.coalesce(F.array_contains("tags", "raw"), F.lit(False))
    return (df.withColumn("is_sorted", is_sorted)
              .withColumn("is_raw", ~F.col("is_sorted") & (raw_meta | raw_tag))
              .withColumn("is_result", F.coalesce(F.col("type") == "result", F.lit(False))))


def asset_classes(data_assets: DataFrame) -> DataFrame:
    """Every distinct asset with its three class flags, never null."""
    return asset_class_columns(distinct_assets(data_assets)).select(
        "asset_id", "name", "is_sorted", "is_raw", "is_result")


def location_columns(df: DataFrame, default_bucket: str = DEFAULT_CONFIG.default_bucket) -> DataFrame:
    """Adds ``source_root``, ``result_root`` and ``location_reason``.

    The source root follows the asset's origin (``s3`` for aws, ``gs`` for
    gcp); a missing bucket or another origin gives no source root. Results
    live under their own bucket or the default one, by asset id.
    """
    sb = F.col("source_bucket")
    origin, bkt, prefix = sb.getField("origin"), sb.getField("bucket"), sb.getField("prefix")
    scheme = F.when(origin == "aws", F.lit("s3")).when(origin == "gcp", F.lit("gs"))
    reason = (F.when(sb.isNull(), F.lit("no_source"))
              .when(bkt.isNull(), F.lit("no_bucket"))
              .when(scheme.isNull(), F.lit("unknown_origin")))
    source_root = F.when(reason.isNull(),
                         F.concat(scheme, F.lit("://"), bkt, F.lit("/"), F.coalesce(prefix, F.lit(""))))
    result_root = F.concat(F.lit("s3://"), F.coalesce(bkt, F.lit(default_bucket)), F.lit("/"), F.col("asset_id"))
    return (df.withColumn("source_root", source_root)
              .withColumn("result_root", result_root)
              .withColumn("location_reason", reason))


def asset_locations(data_assets: DataFrame, default_bucket: str = DEFAULT_CONFIG.default_bucket) -> DataFrame:
    return (location_columns(distinct_assets(data_assets), default_bucket)
            .select("asset_id", "source_root", "result_root", F.col("location_reason").alias("reason")))


def keyed_assets(data_assets: DataFrame, cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct assets with classes, locations and their leading acquisition parsed.

    Columns added: ``acq`` (struct or null), ``subject``, ``session_date``,
    ``acq_time``, ``platform``, ``leading_acquisition`` (as spelled).
    """
    df = location_columns(asset_class_columns(distinct_assets(data_assets)), cfg.default_bucket)
    df = df.withColumn("acq", parse_acquisition(F.col("name")))
    return df.select(
        "*",
        F.col("acq.subject").alias("subject"),
        F.col("acq.session_date").alias("session_date"),
        F.col("acq.acq_time").alias("acq_time"),
        F.col("acq.platform").alias("platform"),
        F.col("acq.acquisition_id").alias("leading_acquisition"),
    ).drop("acq")


def acquisition_index(keyed: DataFrame) -> DataFrame:
    """Numbers the distinct start times of every subject-day from 0.

    Raw and derived assets both count; a time shared by ``ecephys`` and
    ``behavior`` assets is one acquisition, named ``ecephys`` if any asset is.
    """
    per_time = (keyed.where(F.col("acq_time").isNotNull())
                .groupBy("subject", "session_date", "acq_time")
                .agg(F.bool_or(F.col("platform") == "ecephys").alias("any_ecephys"),
                     F.count_distinct("asset_id").alias("n_assets")))
    w = Window.partitionBy("subject", "session_date").orderBy("acq_time")
    return per_time.select(
        "subject", "session_date", "acq_time",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        acquisition_id(F.when(F.col("any_ecephys"), F.lit("ecephys")).otherwise(F.lit("behavior")),
                       F.col("subject"), F.col("session_date"), F.col("acq_time")).alias("acquisition_id"),
        "n_assets",
    )


def indexed_assets(keyed: DataFrame, acq_index: DataFrame) -> DataFrame:
    """Keyed assets that begin with an acquisition, with that acquisition's ``idx`` and id."""
    return keyed.join(acq_index.select("subject", "session_date", "acq_time", "idx", "acquisition_id"),
                      ["subject", "session_date", "acq_time"], "inner")


def asset_catalog(keyed: DataFrame, acq_index: DataFrame) -> DataFrame:
    """The keyed asset table: one row per asset with acquisition, idx, kind and reason."""
    kind = (F.when(F.col("is_sorted"), F.lit("sorted")).when(F.col("is_raw"), F.lit("raw"))
            .when(F.col("is_result"), F.lit("result")).otherwise(F.lit("other")))
    joined = keyed.join(acq_index.select("subject", "session_date", "acq_time", "idx"),
                        ["subject", "session_date", "acq_time"], "left")
    return joined.select(
        "asset_id", "name", F.col("leading_acquisition").alias("acquisition_id"),
        "subject", "session_date", "acq_time", "idx", kind.alias("kind"), "created",
        F.when(F.col("leading_acquisition").isNull(), F.lit("unparsed_name")).alias("reason"),
    )


def session_asset_matches(sessions: DataFrame, indexed: DataFrame) -> DataFrame:
    """Every session joined to all assets of the acquisition its idx names (raw and derived).

    Returns the session key columns plus the asset columns of ``indexed``.
    """
    s = sessions.select("subject", "session_date", "idx", "session_id")
    return s.join(indexed, ["subject", "session_date", "idx"], "inner")


def _pick(df: DataFrame, keys: list[str], cols: list[str], order: list) -> DataFrame:
    """Top-1 per group by a struct order, as one partial+final aggregate."""
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("pick"))
              .select(*keys, "pick.*"))


def raw_asset_pick(matches: DataFrame) -> DataFrame:
    """Per session, the raw asset: names beginning ``ecephys`` first, then the latest."""
    raw = matches.where("is_raw")
    return _pick(raw, ["session_id"], ["asset_id", "name", "created", F.col("source_root").alias("root")],
                 [F.col("name").startswith("ecephys"), F.col("created"), F.col("asset_id")])


def sorting_candidates(matches: DataFrame, sorter: str = DEFAULT_CONFIG.sorter) -> DataFrame:
    """Matched spike sorting outputs of one sorter, errored ones included."""
    return matches.where(F.col("is_sorted") & (F.col("sorter") == sorter)
                         & ~F.coalesce(F.col("is_sorting_analyzer"), F.lit(False)))


def sorted_asset_pick(matches: DataFrame, sorter: str = DEFAULT_CONFIG.sorter) -> DataFrame:
    """Per session, the latest good spike sorting output, else the latest errored one.

    ``all_errored``: every candidate errored. ``newer_errored``: an errored
    candidate is newer than the pick.
    """
    cand = sorting_candidates(matches, sorter).withColumn("err", F.coalesce(F.col("is_sorting_error"), F.lit(False)))
    agg = cand.groupBy("session_id").agg(
        F.max_by(F.struct("asset_id", "name", "created"),
                 F.struct(~F.col("err"), F.col("created"), F.col("asset_id"))).alias("pick"),
        F.bool_and("err").alias("all_errored"),
        F.max(F.when(F.col("err"), F.struct("created", "asset_id"))).alias("last_err"),
    )
    return agg.select(
        "session_id", "pick.asset_id", "pick.name", "pick.created", "all_errored",
        F.coalesce(F.col("last_err") > F.struct(F.col("pick.created"), F.col("pick.asset_id")),
                   F.lit(False)).alias("newer_errored"),
    )


def surface_asset_by_day(indexed: DataFrame) -> DataFrame:
    """Per subject-day, the latest raw asset of the day's idx 1 acquisition."""
    raw1 = indexed.where((F.col("idx") == 1) & F.col("is_raw"))
    return _pick(raw1, ["subject", "session_date"], ["asset_id", F.col("source_root").alias("root")],
                 [F.col("created"), F.col("asset_id")])


def surface_channel_asset(sessions: DataFrame, surface_by_day: DataFrame) -> DataFrame:
    """Every session gets its day's surface channel pick, whether or not idx 1 is registered."""
    return (sessions.select("session_id", "subject", "session_date")
            .join(surface_by_day, ["subject", "session_date"], "inner")
            .select("session_id", "asset_id", "root",
                    F.when(F.col("root").isNotNull(), F.substring_index("root", "/", -1))
                    .alias("surface_channels_id")))


def process_candidates(matches: DataFrame, processes: tuple[str, ...] = DEFAULT_CONFIG.processes) -> DataFrame:
    """Matched assets once for every process whose name theirs contains."""
    procs = F.array(*[F.lit(p) for p in processes])
    return matches.select("session_id", "asset_id", "name", "created",
                          F.explode(F.filter(procs, lambda p: F.col("name").contains(p))).alias("process"))


def process_asset_pick(matches: DataFrame, processes: tuple[str, ...] = DEFAULT_CONFIG.processes) -> DataFrame:
    """Per session and process, the latest matched asset whose name contains the process name."""
    return _pick(process_candidates(matches, processes), ["session_id", "process"], ["asset_id", "name", "created"],
                 [F.col("created"), F.col("asset_id")])


def latest_asset_per_acquisition(keyed: DataFrame) -> DataFrame:
    """The most recent asset of every acquisition (as spelled) and class."""
    cls = F.when(F.col("is_sorted"), F.lit("sorted")).when(F.col("is_raw"), F.lit("raw")).otherwise(F.lit("other"))
    df = keyed.where(F.col("leading_acquisition").isNotNull()).withColumn("class", cls)
    return _pick(df.withColumnRenamed("leading_acquisition", "acquisition_id"), ["acquisition_id", "class"],
                 ["asset_id", "created"], [F.col("created"), F.col("asset_id")])


def sessions_with_assets(catalog: DataFrame) -> DataFrame:
    """Distinct sessions named by the catalog, with their number of assets."""
    return (catalog.where(F.col("acquisition_id").isNotNull() & F.col("idx").isNotNull())
            .groupBy("subject", "session_date", "idx")
            .agg(F.count_distinct("asset_id").alias("n_assets"))
            .select("subject", "session_date", "idx",
                    print_session_id(F.col("subject"), F.col("session_date"), F.col("idx")).alias("session_id"),
                    "n_assets"))


def duplicate_raw_uploads(indexed: DataFrame) -> DataFrame:
    """Acquisitions with two or more raw assets, such as re-uploads or both platform spellings."""
    return (indexed.where("is_raw")
            .groupBy("subject", "session_date", "acq_time", "acquisition_id")
            .agg(F.count_distinct("asset_id").alias("n_raw"),
                 F.array_sort(F.collect_set("asset_id")).alias("asset_ids"))
            .where(F.col("n_raw") >= 2)
            .select("acquisition_id", "n_raw", "asset_ids"))


def orphan_assets(keyed: DataFrame) -> DataFrame:
    """Assets whose names carry no acquisition, and whether trimming the name would fix that."""
    trimmed = F.regexp_replace(F.col("name"), r"^ +| +$", "")
    return (keyed.where(F.col("leading_acquisition").isNull())
            .select("asset_id", "name", "type", "created",
                    parse_acquisition(trimmed).isNotNull().alias("trimmed_parses")))


def gamma_lineage_flags(keyed: DataFrame, token: str = "Gamma") -> DataFrame:
    """For assets with provenance: whether a direct parent's name contains ``token``."""
    edges = (keyed.where(F.size("provenance") > 0)
             .select("asset_id", F.explode("provenance").alias("parent_id")))
    parents = keyed.select(F.col("asset_id").alias("parent_id"),
                           F.col("name").contains(token).alias("parent_hit"))
    return (edges.join(parents, "parent_id", "left")
            .groupBy("asset_id")
            .agg(F.coalesce(F.bool_or("parent_hit"), F.lit(False)).alias("has_gamma_parent")))


def contaminated_facemap_outputs(process_picks: DataFrame, keyed: DataFrame, sessions_acq: DataFrame) -> DataFrame:
    """Marks a session's latest facemap output void when its first parent is another session's raw asset.

    ``sessions_acq``: ``session_id, subject, session_date, acq_time`` of each
    session's own acquisition. A void pick stays the pick.
    """
    picks = (process_picks.where(F.col("process") == "facemap")
             .select("session_id", "asset_id")
             .join(keyed.select("asset_id", "provenance"), "asset_id", "left")
             .select("session_id", "asset_id", F.try_element_at("provenance", F.lit(1)).alias("source_asset_id")))
    sources = keyed.where("is_raw").select(
        F.col("asset_id").alias("source_asset_id"), F.col("subject").alias("src_subject"),
        F.col("session_date").alias("src_date"), F.col("acq_time").alias("src_time"))
    own = sessions_acq.select("session_id", "subject", "session_date", "acq_time")
    j = picks.join(sources, "source_asset_id", "left").join(own, "session_id", "left")
    differs = (F.col("src_subject").isNotNull()
               & ~(F.col("src_subject").eqNullSafe(F.col("subject"))
                   & F.col("src_date").eqNullSafe(F.col("session_date"))
                   & F.col("src_time").eqNullSafe(F.col("acq_time"))))
    return j.select("session_id", "asset_id", "source_asset_id", F.coalesce(differs, F.lit(False)).alias("is_void"))
