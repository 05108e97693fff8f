"""Training spreadsheets: session lists, subject rosters and the recording tracking sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcat.config import DEFAULT_CONFIG, CatalogConfig
from labcat.functions.numbering import sequential_positions
from labcat.functions.times import trim_ws
from labcat.sources.sheets import pivot_columns

_STAMP = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)$"


def _source_flag(cfg: CatalogConfig):
    return F.col("file").startswith(cfg.training_nsb_prefix)


def _in_sources(cfg: CatalogConfig):
    return F.col("file").startswith(cfg.training_prefix) | F.col("file").startswith(cfg.training_nsb_prefix)


def training_session_list(present: DataFrame, headers: DataFrame, cfg: CatalogConfig = DEFAULT_CONFIG,
                          extra: tuple[str, ...] = ()) -> DataFrame:
    """Training sessions from the per-subject sheets of both workbook sources.

    A subject with a sheet in the second source loses all its first-source
    rows. Rows ignored with exactly ``'1'`` and rows without a valid start
    time are dropped. The start column is the sheet's leftmost column whose
    name holds ``start`` and ``date`` or ``time``. ``present`` holds the
    normalized cells that exist (see ``present_cells``) and ``headers`` the
    winning columns. The sheets' columns named in ``extra`` follow, '' where
    a sheet lacks them.
    """
    is_start = F.col("column").contains("start") & (F.col("column").contains("date") | F.col("column").contains("time"))
    # Only cells that a session is made of are joined and sorted; a row without any has no start time either.
    used = is_start | F.col("column").isin("rig_name", "task_version", "ignore", *extra)
    subj = present.where(_in_sources(cfg) & F.col("sheet").rlike(r"^\d+$") & used).withColumn("nsb", _source_flag(cfg))
    start_cols = (headers.where(is_start)
                  .groupBy("file", "sheet").agg(F.min_by("column", "col_pos").alias("start_col")))
    rows = subj.join(start_cols.hint("shuffle_hash"), ["file", "sheet"], "left")  # one small row for each sheet
    wide = (rows.groupBy("file", "sheet", "row_id", "nsb")
            .agg(F.max(F.when(F.col("column") == F.col("start_col"), F.col("value"))).alias("start"),
                 F.coalesce(F.max(F.when(F.col("column") == "rig_name", F.col("value"))), F.lit("")).alias("rig_name"),
                 F.coalesce(F.max(F.when(F.col("column") == "task_version", F.col("value"))), F.lit("")).alias("task_version"),
                 F.max(F.when(F.col("column") == "ignore", F.col("value"))).alias("ignore"),
                 *[F.coalesce(F.max(F.when(F.col("column") == c, F.col("value"))), F.lit("")).alias(c) for c in extra]))
    nsb_subjects = (headers.where(F.col("file").startswith(cfg.training_nsb_prefix))
                    .select("sheet").where(F.col("sheet").rlike(r"^\d+$"))
                    .distinct().withColumn("in_nsb", F.lit(True)))
    # One pass: a first-source row survives only when its subject has no second-source sheet.
    kept = (wide.join(nsb_subjects, "sheet", "left")
            .where(F.col("nsb") | F.col("in_nsb").isNull()).drop("in_nsb"))
    parts = [F.regexp_extract("start", _STAMP, i).cast("int") for i in range(1, 7)]
    start_time = F.when(F.col("start").rlike(_STAMP), F.try_make_timestamp_ntz(*parts))
    return (kept.where(~F.coalesce(F.col("ignore") == "1", F.lit(False)))
            .withColumn("start_time", start_time)
            .where(F.col("start_time").isNotNull())
            .select(F.col("sheet").try_cast("bigint").alias("subject"), "nsb", "file", "row_id", "start_time",
                    F.to_date("start_time").alias("session_date"), "rig_name", "task_version", *extra))


def stage_progress(sessions: DataFrame) -> DataFrame:
    """Each subject's training stages: unbroken runs of sessions with one task version.

    ``sessions`` are :func:`training_session_list`'s with ``pass`` and
    ``dprime_same_modality``. A return to an earlier version is a new stage.
    Performance that isn't a plain decimal number is left out of the mean.
    """
    in_order = Window.partitionBy("subject").orderBy("start_time", "file", "row_id")
    begins = F.coalesce(F.col("task_version") != F.lag("task_version").over(in_order), F.lit(True)).cast("int")
    numbered = sessions.withColumn("begins", begins).withColumn("stage", F.sum("begins").over(in_order).cast("int"))
    dprime = F.when(F.col("dprime_same_modality").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
                    F.col("dprime_same_modality")).cast("double")
    return numbered.groupBy("subject", "stage", "task_version").agg(
        F.min("session_date").alias("first_date"), F.max("session_date").alias("last_date"), F.count("*").alias("sessions"),
        F.count_if(F.col("pass") == "1").alias("passed"), F.avg(dprime).alias("mean_dprime"))


def compare_training_sessions(new: DataFrame, old: DataFrame) -> DataFrame:
    """Both lists' sessions, matched by sheet row, with ``status`` added, removed, changed or same.

    A session is changed when its start, rig or task version differs. Removed
    sessions keep their old values.
    """
    keys, values = ["file", "subject", "row_id"], ["nsb", "start_time", "session_date", "rig_name", "task_version"]
    side = lambda rows, name: rows.select(*keys, F.struct(*values).alias(name))
    both = side(new, "now").join(side(old, "before"), keys, "full")
    same = F.lit(True)
    for column in ("start_time", "rig_name", "task_version"):
        same = same & F.col(f"now.{column}").eqNullSafe(F.col(f"before.{column}"))
    status = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed")
              .when(same, "same").otherwise("changed"))
    return both.withColumn("shown", F.coalesce("now", "before")).select(*keys, *(f"shown.{c}" for c in values), status.alias("status"))


ROSTER_FIELDS = ["alive", "genotype", "sex", "trainer", "birthdate"]


def training_subject_roster(present: DataFrame, cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """The subject roster from the ``all_mice`` sheets; the second source wins per subject.

    ``present`` holds normalized cells (the full grid or only existing cells).
    """
    roster = present.where(_in_sources(cfg) & (F.col("sheet") == "all_mice"))
    wide = pivot_columns(roster, ["file", "row_id"], ["mouse_id"] + ROSTER_FIELDS)
    wide = (wide.where(F.col("mouse_id").rlike(r"^\d+$"))
            .withColumn("nsb", _source_flag(cfg))
            .withColumn("subject", F.col("mouse_id").try_cast("bigint")))
    best = (wide.groupBy("subject")
            .agg(F.min_by(F.struct("nsb", *ROSTER_FIELDS),
                          F.struct(~F.col("nsb"), F.col("file"), F.col("row_id"))).alias("r")))
    return best.select("subject", "r.nsb", "r.alive", "r.genotype", "r.sex", "r.trainer",
                       F.try_to_date(F.when(F.col("r.birthdate") != "", F.col("r.birthdate")),
                                     "M/d/yyyy").alias("birthdate"))


TRACKING_HEADERS = {
    "date": "date", "mouse": "mouse", "probes in brain": "probes",
    "injection substance": "substance", "is perturbation experiment": "perturbation",
}


def tracking_sheet_import(cells: DataFrame, manifest: DataFrame, cfg: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Manifest entries made from the recording tracking sheet.

    ``day`` is a running count of dated rows per mouse, taken before rows
    without a valid date or without probes are dropped. ``is_new`` marks rows
    whose source path is not yet listed (nor listed by an earlier row).
    """
    c = (cells.where(F.col("file").startswith(cfg.tracking_prefix)
                                     & (F.col("sheet") == cfg.tracking_sheet)))
    names = F.create_map(*[x for k, v in TRACKING_HEADERS.items() for x in (F.lit(k), F.lit(v))])
    headers = (c.where(F.col("row_pos") == 1)
               .withColumn("field", F.try_element_at(
                   names, F.regexp_replace(F.lower(trim_ws(F.col("value"))), r"\s+", " ")))
               .where(F.col("field").isNotNull())
               .groupBy("file", "field").agg(F.min("col_pos").alias("col_pos")))
    vals = (c.where(F.col("row_pos") > 1).join(headers, ["file", "col_pos"], "inner")
            .withColumn("value", F.when(F.col("value") != "", F.col("value"))))
    rows = (vals.groupBy("file", "row_pos")
            .agg(*[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in TRACKING_HEADERS.values()]))
    w = Window.partitionBy("mouse").orderBy("file", "row_pos").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("day", F.count("date").over(w).cast("int"))
    d = F.try_to_date(F.col("date"), "M/d/yyyy")
    letters = F.array(*[F.lit(x) for x in "ABCDEF"])
    kept = (rows.withColumn("session_date", F.when(F.col("date").rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), d))
            .where(F.col("session_date").isNotNull() & F.col("probes").rlike("[A-F]")))
    sub = F.lower(F.col("substance"))
    injection = (F.when(sub.contains("control") | sub.contains("acsf"), F.lit("control"))
                 .when(F.col("substance").isNotNull(), F.lit("perturbation"))
                 .when(F.col("perturbation").isNotNull(), F.lit("unknown_type")))
    kept = kept.select(
        "file", F.col("row_pos").cast("int").alias("row_pos"), F.col("mouse").try_cast("bigint").alias("subject"),
        "session_date", "day",
        F.concat(F.lit(cfg.tracking_source_prefix), F.col("mouse"), F.lit("_"),
                 F.date_format("session_date", "yyyyMMdd")).alias("source_path"),
        F.array_join(F.filter(letters, lambda x: ~F.col("probes").contains(x)), "").alias("probe_letters_to_skip"),
        injection.alias("injection"),
    )
    listed = (manifest.where((F.col("session_type") == "ephys") & (F.col("project") == cfg.default_project))
              .select("source_path").distinct().withColumn("listed", F.lit(True)))
    first = Window.partitionBy("source_path").orderBy("file", "row_pos")
    return (kept.join(listed, "source_path", "left")
            .withColumn("is_new", F.col("listed").isNull() & (F.row_number().over(first) == 1))
            .select("file", "row_pos", "subject", "session_date", "day", "source_path",
                    "probe_letters_to_skip", "injection", "is_new"))


def tracking_manifest_rows(imported: DataFrame, manifest: DataFrame, manifest_file: str,
                           project: str = DEFAULT_CONFIG.default_project) -> DataFrame:
    """New tracking rows as manifest entries of type ephys, numbered after the manifest.

    Their options hold the probes to skip and what was injected.
    """
    injected = lambda kind: F.when(F.col("injection") == kind, F.lit(True))
    options = F.to_json(F.struct(
        F.when(F.col("probe_letters_to_skip") != "", F.col("probe_letters_to_skip")).alias("probe_letters_to_skip"),
        injected("control").alias("is_injection_control"), injected("perturbation").alias("is_injection_perturbation"),
        F.when(F.col("injection") == "unknown_type", F.col("injection")).alias("is_perturbation")))
    start = manifest.agg(F.coalesce(F.max("entry_pos"), F.lit(-1)).alias("m"))
    new = sequential_positions(imported.where("is_new"), ["file", "row_pos"], name="n")
    new = new.crossJoin(F.broadcast(start))  # start holds one row: the last entry position
    return new.select(
        (F.col("m") + F.col("n")).alias("entry_pos"), F.lit(manifest_file).alias("manifest_file"),
        F.lit("ephys").alias("session_type"), F.lit(project).alias("project"), "source_path",
        F.lit(None).cast("int").alias("idx"), F.col("day"), F.lit(None).cast("int").alias("ephys_day"),
        F.when(options != "{}", options).alias("session_kwargs"),
        F.lit(None).cast("string").alias("notes"), F.array().cast("array<string>").alias("issues"))
