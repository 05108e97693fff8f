"""File discovery: the files of raw and result assets and the roles they play.

Object stores are listed once into an inventory table. Each object carries
its storage root (``<scheme>://<bucket>/<first segment>``) and its depth
below it, so "the files of an asset" is an equi-join on the root instead of
a directory walk per asset, and depth filters cut the listing down before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labcat.config import DEFAULT_CONFIG, CatalogConfig
from labcat.functions.keys import with_session_key
from labcat.functions.paths import bucket, first_token, key_segments, scheme, stem, storage_root, suffix
from labcat.session import write_and_read

VIDEO_SUFFIXES = [".mp4", ".avi", ".wmv", ".mov"]


def _parent_of(path: Column) -> Column:
    tail = F.substring_index(path, "/", -1)
    return F.substring(path, F.lit(1), F.length(path) - F.length(tail) - 1)


def objects_below(roots: DataFrame, inventory: DataFrame, max_depth: int | None, strip_trailing: bool = True) -> DataFrame:
    """Objects up to ``max_depth`` segments (None: any number) below each distinct ``root`` of ``roots``.

    Returns ``root, path, parent, name, is_dir, size, rel_depth``. A root may
    name a top-level folder (the usual case, joined on the inventory's own
    root after a depth filter), a bucket, or a deeper folder; only the kinds
    present among the (small) root table are planned. With
    ``strip_trailing`` false a root ending in '/' is taken literally.
    """
    r = (roots.select("root").where(F.col("root").isNotNull()).distinct()
         .withColumn("rn", F.regexp_replace("root", "/+$", "") if strip_trailing else F.col("root"))
         .withColumn("k", key_segments(F.col("rn"))))
    kinds = {row["kind"] for row in r.select(F.least(F.col("k"), F.lit(2)).alias("kind")).distinct().collect()}
    inv = inventory.select("path", "parent", "name", "is_dir", "size", F.col("root").alias("inv_root"), "depth")
    cols = ["root", "path", "parent", "name", "is_dir", "size", "rel_depth"]
    parts = []
    near = lambda depth: F.lit(True) if max_depth is None else depth <= max_depth
    if 1 in kinds:
        inv1 = inv.where((F.col("depth") >= 1) & near(F.col("depth")))
        parts.append(r.where(F.col("k") == 1).join(inv1, F.col("rn") == F.col("inv_root"), "inner")
                     .withColumn("rel_depth", F.col("depth")).select(*cols))
    if 0 in kinds:
        inv0 = (inv.withColumn("keysegs", key_segments(F.col("path")))
                .withColumn("bucket_root", F.concat(scheme(F.col("path")), F.lit("://"), bucket(F.col("path"))))
                .where((F.col("keysegs") >= 1) & near(F.col("keysegs"))))
        parts.append(r.where(F.col("k") == 0).join(inv0, F.col("rn") == F.col("bucket_root"), "inner")
                     .withColumn("rel_depth", F.col("keysegs")).select(*cols))
    if 2 in kinds:
        deep_r = r.where(F.col("k") >= 2).withColumn("sr", storage_root(F.col("rn")))
        parts.append(deep_r.join(inv.where(F.col("depth") >= 2), F.col("sr") == F.col("inv_root"), "inner")
                     .where(F.col("path").startswith(F.concat(F.col("rn"), F.lit("/"))))
                     .withColumn("rel_depth", F.col("depth") + 1 - F.col("k"))
                     .where(near(F.col("rel_depth"))).select(*cols))
    if not parts:
        return inv.limit(0).select(F.lit(None).cast("string").alias("root"), "path", "parent", "name", "is_dir",
                                   "size", F.lit(None).cast("int").alias("rel_depth"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rel_depth", F.col("rel_depth").cast("int"))


def raw_objects_below(raw_pick: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct objects up to three levels below every raw root, written once and read by later steps."""
    roots = raw_pick.where(F.col("root").isNotNull()).select("root")
    return write_and_read(objects_below(roots, inventory, 3).dropDuplicates(["root", "path"]), "raw-below")


def raw_listing_by_root(below: DataFrame) -> DataFrame:
    """The entries of each raw root that discovery looks at, from :func:`raw_objects_below`.

    Files at depth 1, every entry at depth 2, and entries at depth 3 whose
    parent is a depth-2 directory whose name (before its first '.') holds
    ``ecephys``. Depth-1 directories are not listed.
    """
    d2 = below.where(F.col("rel_depth") == 2)
    eph = (d2.where(F.col("is_dir") & first_token(F.col("name")).contains("ecephys"))
           .select("root", F.col("path").alias("parent")))
    d3 = below.where(F.col("rel_depth") == 3).join(eph, ["root", "parent"], "left_semi")
    d1 = below.where((F.col("rel_depth") == 1) & ~F.col("is_dir"))
    return (d1.unionByName(d2).unionByName(d3)
            .select("root", "path", "name", F.col("rel_depth").alias("depth"), "is_dir", "size"))


def raw_file_listing(raw_pick: DataFrame, inventory: DataFrame, below: DataFrame | None = None) -> DataFrame:
    """Per session with a raw root: its listed entries, or one ``no_listing`` row when there are none."""
    picks = raw_pick.where(F.col("root").isNotNull()).select("session_id", "root")
    listing = raw_listing_by_root(below if below is not None else raw_objects_below(raw_pick, inventory))
    j = picks.join(listing, "root", "left")
    return j.select("session_id", "path", "name", "depth", "is_dir", "size",
                    F.when(F.col("path").isNull(), F.lit("no_listing")).alias("reason"))


def file_roles(listing: DataFrame) -> DataFrame:
    """Per session: sync file, behaviour/eye/face videos and the settings file, each the smallest path."""
    f = listing.where(F.col("path").isNotNull())
    sfx, stm = suffix(F.col("name")), stem(F.col("name"))
    video = sfx.isin(*VIDEO_SUFFIXES)

    def first(cond: Column) -> Column:
        return F.min(F.when(cond, F.col("path")))

    return f.groupBy("session_id").agg(
        first(sfx.contains(".h5")).alias("sync_file"),
        first(stm.contains("Behavior") & video).alias("behavior_video"),
        first(stm.contains("Eye") & video).alias("eye_video"),
        first(stm.contains("Face") & video).alias("face_video"),
        F.concat(first(F.col("is_dir") & ~sfx.contains(".zarr")), F.lit("/settings.xml")).alias("settings_xml"),
    )


def result_file_listing(picks: DataFrame, keyed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Top-level entries of each picked result asset (``session_id, process, asset_id``).

    Result roots are ``<scheme>://<bucket>/<asset id>``, one segment below a
    bucket, so only depth-1 objects can be their children.
    """
    roots = picks.join(keyed.select("asset_id", "result_root"), "asset_id", "inner")
    children = inventory.where(F.col("depth") == 1).select("parent", "path", "is_dir", "size")
    return (roots.join(children, roots.result_root == children.parent, "inner")
            .select("session_id", "process", "asset_id", "path", "is_dir", "size")
            .dropDuplicates(["session_id", "process", "path"]))


def pose_prediction_files(lp_picks: DataFrame, keyed: DataFrame, sessions: DataFrame, inventory: DataFrame,
                          cameras: tuple[str, ...] = ("side", "face"), gamma_flags: DataFrame | None = None) -> DataFrame:
    """Face-part pose prediction CSVs per session and camera inside the chosen LPFaceParts asset."""
    for cam in cameras:
        if cam not in ("side", "face"):
            raise ValueError(f"unknown camera {cam!r}: expected 'side' or 'face'")
    p = lp_picks
    if gamma_flags is not None:
        p = p.join(gamma_flags.where("has_gamma_parent").select("asset_id"), "asset_id", "left_semi")
    s = sessions.select("session_id", F.concat(F.lpad(F.col("subject").cast("string"), 6, "0"), F.lit("_"),
                                               F.date_format("session_date", "yyyy-MM-dd")).alias("tag"))
    r = (p.join(keyed.select("asset_id", "result_root"), "asset_id", "inner")
         .join(s, "session_id", "inner").select("session_id", "tag", "result_root"))
    d1 = inventory.where(F.col("depth") == 1).select("parent", "path", "name")
    dirs = (r.join(d1, r.result_root == d1.parent, "inner").where(F.col("name").contains(F.col("tag")))
            .groupBy("session_id", "tag").agg(F.min("path").alias("d")))
    cams = dirs.select("session_id", "tag", "d", F.explode(F.array(*[F.lit(c) for c in cameras])).alias("camera"))
    cams = cams.withColumn("c", F.concat(F.col("d"), F.lit("/"), F.col("camera")))
    files = (inventory.where((F.col("depth") == 4) & F.col("name").endswith(".csv"))
             .select("path", "name", _parent_of(F.col("parent")).alias("gp")))
    j = cams.join(files, cams.c == files.gp, "inner")
    base = F.expr("substring(name, 1, length(name) - 4)")
    return (j.where(base.contains(F.concat(F.lit("_"), F.col("tag"), F.lit("_"))))
            .select("session_id", "camera", "path").distinct())


def recording_dirs(listing: DataFrame, inventory: DataFrame) -> DataFrame:
    """The first ``recording*`` folder two levels below each Record Node entry of a session's raw files."""
    nodes = (listing.where(F.col("path").contains("Record Node") & ~F.col("path").contains("zarr"))
             .select("session_id", F.col("path").alias("record_node")).distinct())
    cand = (inventory.where(F.col("name").startswith("recording"))
            .select("path", _parent_of(F.col("parent")).alias("gp")))
    j = nodes.join(cand, nodes.record_node == cand.gp, "left")
    return (j.groupBy("session_id", "record_node").agg(F.min("path").alias("recording_dir"))
            .withColumn("reason", F.when(F.col("recording_dir").isNull(), F.lit("no_recording"))))


_SUBJECT_DAY = r"(\d{6}_\d{4}-\d{2}-\d{2})"  # a folder name may hold several
_TISSUECYTE = r"^Probe_([A-F])(\d+)_channels_(\d{6})_warped_processed_new_sorting\.csv$"


def annotation_files(sessions: DataFrame, inventory: DataFrame, cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-probe annotation files of ephys sessions in the tissuecyte and ibl layouts."""
    eph = sessions.where("is_ephys").select("session_id", "subject", "session_date", "experiment_day")
    tc_prefix = cfg.tissuecyte_root + "/"
    tc = (inventory.where(F.col("path").startswith(tc_prefix) & F.col("name").rlike(_TISSUECYTE))
          .select("path",
                  F.regexp_extract(F.col("parent"), "^" + tc_prefix.replace(".", r"\.") + r"(\d{6})$", 1).alias("folder"),
                  F.regexp_extract("name", _TISSUECYTE, 1).alias("probe"),
                  F.regexp_extract("name", _TISSUECYTE, 2).cast("int").alias("n"),
                  F.regexp_extract("name", _TISSUECYTE, 3).alias("named"))
          .where((F.col("folder") != "") & (F.col("folder") == F.col("named")))
          .select("path", "probe", "n", F.col("folder").cast("bigint").alias("subject")))
    tissue = (eph.join(tc, (eph.subject == tc.subject) & (eph.experiment_day == tc.n), "inner")
              .select("session_id", F.lit("tissuecyte").alias("layout"), "probe", "path"))
    ibl_prefix = cfg.ibl_root + "/"
    rel = F.substring(F.col("path"), len(ibl_prefix) + 1, 1 << 30)
    parts = F.split(rel, "/")
    ib = (inventory.where(F.col("path").startswith(ibl_prefix) & (F.col("name") == "ccf_channel_results.json"))
          .select("path", parts.alias("p"))
          .where((F.size("p") == 4) & F.col("p")[0].rlike(r"^\d+$"))
          .select("path", F.col("p")[0].try_cast("bigint").alias("subject"), F.col("p")[1].alias("d"),
                  F.col("p")[2].alias("e"))
          .withColumn("day", F.explode(F.array_distinct(F.regexp_extract_all("d", F.lit(_SUBJECT_DAY), F.lit(1))))))
    day = F.regexp_extract(eph.session_id, _SUBJECT_DAY, 1)
    ibl = (eph.join(ib, (eph.subject == ib.subject) & (day == ib.day), "inner")
           .where(F.col("d").contains(F.col("session_id")))
           .select("session_id", F.lit("ibl").alias("layout"),
                   F.when(F.regexp_extract("e", r"Probe[^A-F]*([A-F])", 1) != "",
                          F.regexp_extract("e", r"Probe[^A-F]*([A-F])", 1)).alias("probe"), "path"))
    return tissue.unionByName(ibl).dropDuplicates(["session_id", "path"])


_STIM = r"^([^_]+)_(\d{6}|test)_(\d{8})_(\d{6})\.hdf5$"


def stimulus_files(inventory: DataFrame, cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stimulus files of each subject folder; per day only the largest task file stays."""
    repo = cfg.behavior_repo + "/"
    f = (inventory.where(F.col("parent").startswith(repo) & ~F.col("is_dir") & (F.col("size") > 0)
                         & F.col("name").endswith(".hdf5"))
         .withColumn("folder", F.regexp_extract("parent", "^" + repo.replace(".", r"\.") + r"(\d{6})$", 1))
         .where((F.col("folder") != "") & F.col("name").rlike(_STIM)))
    f = f.select(
        "path", "size", "folder",
        F.regexp_extract("name", _STIM, 1).alias("task"), F.regexp_extract("name", _STIM, 2).alias("who"),
        F.try_to_date(F.regexp_extract("name", _STIM, 3), "yyyyMMdd").alias("session_date"),
        F.regexp_extract("name", _STIM, 4).alias("hhmmss"))
    f = (f.where(((F.col("who") == F.col("folder")) | (F.col("who") == "test")) & F.col("session_date").isNotNull())
         .dropDuplicates(["path"]))
    f = f.withColumn("subject", F.col("folder").cast("bigint")).withColumn("is_test", F.col("who") == "test")
    f = f.withColumn("is_task", F.col("task").contains("DynamicRouting"))
    w = Window.partitionBy("subject", "session_date", "is_task").orderBy(
        F.col("size").desc(), F.col("is_test").asc(), F.col("path").asc())
    kept = f.withColumn("rn", F.row_number().over(w)).where(~F.col("is_task") | (F.col("rn") == 1))
    t = F.col("hhmmss")
    return kept.select("subject", "task", "session_date",
                       F.concat_ws(":", F.substring(t, 1, 2), F.substring(t, 3, 2), F.substring(t, 5, 2))
                       .alias("start_time"), "size", "path", "is_test")


def subject_folders(inventory: DataFrame, cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subject folders of the behaviour repository; denied names are left out, doubles flagged."""
    denied = F.lit(False)
    for tok in cfg.denied_folder_tokens:
        denied = denied | F.col("name").contains(tok)
    subj = F.regexp_extract("name", r"(?:^|\D)(\d{6})(?:\D|$)", 1)
    kept = (inventory.where(F.col("is_dir") & (F.col("parent") == cfg.behavior_repo))
            .where(~denied & (subj != "")).select(subj.cast("bigint").alias("subject"), "path").distinct())
    n = kept.groupBy("subject").agg(F.count(F.lit(1)).alias("n"))
    return kept.join(n, "subject").select("subject", "path", (F.col("n") > 1).alias("conflict"))


def sessions_from_listing(folders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per subject folder, the sorted distinct sessions parsed from its entries' names."""
    kids = (with_session_key(inventory.select("parent", "name")
                             .join(folders.select(F.col("path").alias("parent")), "parent", "left_semi"), "name")
            .select("parent", F.col("session_id").alias("sid"))
            .where(F.col("sid").isNotNull()).distinct())
    per = kids.groupBy("parent").agg(F.array_sort(F.collect_list("sid")).alias("sessions"))
    j = folders.join(per, folders.path == per.parent, "left")
    return j.select("path", "subject",
                    F.coalesce(F.col("sessions"), F.array().cast("array<string>")).alias("sessions"))
