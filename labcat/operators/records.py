"""Declared experiment tables: epoch durations, constraint checks, record changes and ages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.session import write_and_read


def epoch_durations(epochs: DataFrame) -> DataFrame:
    """Whole-second stop less whole-second start, in minutes to two decimals (halves away from zero)."""
    return (epochs.where(F.col("start_time").isNotNull() & F.col("stop_time").isNotNull())
            .select("session_id", "tags",
                    F.round((F.floor("stop_time") - F.floor("start_time")) / 60.0, 2).alias("duration_min")))


def epoch_constraint_violations(epochs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows breaking the epochs table's uniqueness, ordering or session reference rules.

    As in SQL a null passes every rule. One row per rule and distinct
    violating ``(session_id, start_time, stop_time)`` with the number of
    table rows holding those values.
    """
    key = ["session_id", "start_time", "stop_time"]
    groups = epochs.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    unique = (groups.where(F.col("session_id").isNotNull() & F.col("start_time").isNotNull()
                           & F.col("stop_time").isNotNull() & (F.col("n") > 1))
              .withColumn("rule", F.lit("unique")))
    order = groups.where(F.col("stop_time") < F.col("start_time")).withColumn("rule", F.lit("order"))
    known = sessions.select("session_id").distinct()
    fk = (groups.where(F.col("session_id").isNotNull()).join(known, "session_id", "left_anti")
          .withColumn("rule", F.lit("foreign_key")))
    return reduce(DataFrame.unionByName, [unique, order, fk]).select("rule", *key, "n")


def apply_record_changes(table: DataFrame, adds: DataFrame, deletes: DataFrame, keys: list[str]) -> DataFrame:
    """A new snapshot: rows matching a delete key go first, then every add replaces its key.

    Keys compare null-safely. The input snapshot is not changed; write the
    result to a new path.
    """
    def anti(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys]).distinct()
        cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
        return left.join(r, cond, "left_anti")

    kept = anti(anti(table, deletes), adds)
    return kept.unionByName(adds.select(*table.columns))


def read_records(table: DataFrame, **equals) -> DataFrame:
    """Records whose named columns equal the given values (null-safe)."""
    out = table
    for k, v in equals.items():
        out = out.where(F.col(k).eqNullSafe(F.lit(v)))
    return out


def subject_ages(sessions: DataFrame, acq_index: DataFrame, roster: DataFrame) -> DataFrame:
    """Age in whole days (rounded from the exact difference) at the start of each ephys recording."""
    s = sessions.where("is_ephys").select("session_id", "subject", "session_date", "idx")
    a = acq_index.select("subject", "session_date", "idx", "acq_time")
    r = roster.where(F.col("birthdate").isNotNull()).select("subject", "birthdate")
    j = s.join(a, ["subject", "session_date", "idx"], "inner").join(r, "subject", "inner")
    start = F.to_timestamp_ntz(F.concat_ws(" ", F.date_format("session_date", "yyyy-MM-dd"), F.col("acq_time")),
                               F.lit("yyyy-MM-dd HH:mm:ss"))
    j = j.withColumn("start", start)
    secs = F.timestamp_diff("SECOND", F.col("birthdate").cast("timestamp_ntz"), F.col("start"))
    return j.select("session_id", "subject", "start", "birthdate",
                    F.round(secs / 86400.0, 0).cast("int").alias("age_days"))


def count_rule_values(tables: dict[str, DataFrame], rules: list[dict],
                      keys: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Every table's rows counted (``n``) by the columns that rules and keys name, with a flag for each check.

    Each table is scanned once, and copies are added up before they move; all
    rules then read these counts.
    """
    counted = {}
    for name in dict.fromkeys(name for r in rules for name in (r["table"], r.get("ref_table")) if name):
        own = [r for r in rules if r["table"] == name]
        columns = dict.fromkeys([
            *(keys or {}).get(name, []), *(c for r in own for c in r.get("columns") or tables[name].columns),
            *(c for r in rules if r.get("ref_table") == name for c in r["ref_columns"])])
        checks = [(~F.coalesce(F.expr(r["condition"]), F.lit(True))).alias(f"breaks_{r['name']}")
                  for r in own if r["kind"] == "check"]
        rows = tables[name].select(*columns, *checks)
        counted[name] = write_and_read(rows.groupBy(*rows.columns).agg(F.count("*").alias("n")), "rule-values")
    return counted


def broken_rows(counted: dict[str, DataFrame], rules: list[dict], keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows that break a rule, as ``(table, rule, kind, key, n)``, from :func:`count_rule_values`'s result."""
    out = []
    for r in rules:
        rows, columns = counted[r["table"]], r.get("columns") or []
        filled = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns], F.lit(True))
        if r["kind"] in ("primary_key", "unique"):
            repeated = rows.groupBy(*columns).agg(F.sum("n").alias("held")).where("held > 1").drop("held")
            bad = rows.where(filled).join(repeated, columns, "left_semi")
            if r["kind"] == "primary_key":
                bad = bad.union(rows.where(~filled).select(*bad.columns))
        elif r["kind"] == "foreign_key":
            known = counted[r["ref_table"]].select(*[F.col(there).alias(here) for there, here in zip(r["ref_columns"], columns)])
            bad = rows.where(filled).join(known.distinct(), columns, "left_anti")
        elif r["kind"] == "check":
            bad = rows.where(F.col(f"breaks_{r['name']}"))
        else:
            raise ValueError(f"unknown rule kind {r['kind']!r}")
        shown = (keys or {}).get(r["table"]) or columns or [c for c in rows.columns if c != "n" and not c.startswith("breaks_")]
        out.append(bad.groupBy(*shown).agg(F.sum("n").alias("n")).select(
            F.lit(r["table"]).alias("table"), F.lit(r["name"]).alias("rule"), F.lit(r["kind"]).alias("kind"),
            F.to_json(F.struct(*shown)).alias("key"), "n"))
    return reduce(DataFrame.unionByName, out)


def validate_constraints(tables: dict[str, DataFrame], rules: list[dict],
                         keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows that break declared rules, as ``(table, rule, kind, key, n)``.

    Each rule is a dict with ``table``, ``name`` and ``kind``: ``primary_key``
    or ``unique`` (``columns``), ``foreign_key`` (``columns``, ``ref_table``,
    ``ref_columns``; composite keys allowed) or ``check`` (``condition``, a SQL
    predicate). As in SQL a null passes checks, foreign keys and uniqueness
    (primary keys also reject nulls). ``key`` holds the offending rows' values
    as a JSON object, in the table's columns of ``keys`` or else in those of
    the rule, and ``n`` the number of rows holding them.
    """
    return broken_rows(count_rule_values(tables, rules, keys), rules, keys)


def rule_summary(counted: dict[str, DataFrame], broken: DataFrame, rules: list[dict]) -> DataFrame:
    """For every rule, also unbroken ones, the rows of its table (``checked``) and those that break it (``broken``)."""
    totals = []
    for name in dict.fromkeys(r["table"] for r in rules):
        names = F.array(*[F.lit(r["name"]) for r in rules if r["table"] == name])
        totals.append(counted[name].agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked")).select(
            F.lit(name).alias("table"), F.explode(names).alias("rule"), "checked"))
    held = broken.groupBy("table", "rule").agg(F.sum("n").alias("broken"))
    return reduce(DataFrame.unionByName, totals).join(held, ["table", "rule"], "left").select(
        F.col("table").alias("table_name"), "rule", "checked", F.coalesce("broken", F.lit(0)).cast("bigint").alias("broken"))


# What tells the rows of each experiment table apart, and the rules that its rows must keep.
EXPERIMENT_KEYS = {
    "subjects": ["subject"], "sessions": ["session_id"], "data_assets": ["asset_id"],
    "epochs": ["session_id", "start_time", "stop_time"], "electrode_groups": ["session_id", "name"],
    "electrodes": ["session_id", "group_name", "channel_index"],
}
_OF_SESSION = {"name": "session", "kind": "foreign_key", "columns": ["session_id"], "ref_table": "sessions",
               "ref_columns": ["session_id"]}
EXPERIMENT_RULES = [
    {"table": "subjects", "name": "sex", "kind": "check", "columns": ["sex"], "condition": "nullif(sex, '') in ('M', 'F', 'U')"},
    {"table": "sessions", "name": "subject", "kind": "foreign_key", "columns": ["subject"], "ref_table": "subjects",
     "ref_columns": ["subject"]},
    *({"table": name, "name": "key", "kind": "unique", "columns": EXPERIMENT_KEYS[name]}
      for name in ("data_assets", "epochs", "electrode_groups", "electrodes")),
    {"table": "epochs", **_OF_SESSION},
    {"table": "electrode_groups", **_OF_SESSION},
    {"table": "electrode_groups", "name": "name", "kind": "check", "columns": ["name"], "condition": "lower(name) like 'probe%'"},
    {"table": "electrodes", "name": "channel", "kind": "check", "columns": ["channel_index"], "condition": "channel_index > 0"},
    {"table": "electrodes", "name": "group", "kind": "foreign_key", "columns": ["session_id", "group_name"],
     "ref_table": "electrode_groups", "ref_columns": ["session_id", "name"]},
]
