"""Session keys parsed out of names, ids and paths, as JVM-side column expressions.

A session is ``(subject, session_date, idx)`` and prints as
``<subject>_<yyyy-MM-dd>`` with ``_<idx>`` when idx is above 0. The same
session is spelled many ways: ``600042_20221003``, ``600042_2022-10-03``,
``DRpilot_600042_20221003``, ``2022-10-06_10-13-20_600042`` or an acquisition
``ecephys_600042_2022-10-06_10-13-20``. The grammar:

* DATE ``20\\d{2}-?\\d{2}-?\\d{2}``; TIME ``([01]\\d|2[0-3])[-:]?[0-5]\\d[-:]?[0-5]\\d``.
* date: the first DATE preceded by the start or a non-digit and followed by a
  non-digit or the end, dashes removed, read as ``yyyyMMdd`` (null if not a
  real date).
* time: the TIME right after that DATE and one of ``_``, ``T`` or space.
* subject: every such DATE (with its separator and TIME) is blanked out, then
  the first run of exactly six digits bounded by non-digits or the ends.
* idx: the digit of ``DATE_<digit>`` at the very end, else 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE = r"20\d{2}-?\d{2}-?\d{2}"
TIME = r"(?:[01]\d|2[0-3])[-:]?[0-5]\d[-:]?[0-5]\d"

_DATE_FIRST = r"(?:^|\D)(" + DATE + r")(?:\D|$)"
_AFTER_DATE = r"(?s)(?:^|\D)" + DATE + r"(?:(\D.*)|$)"
_TIME_AFTER = r"^[_T ](" + TIME + r")"
_DATE_BLANK = r"(?:^|\D)" + DATE + r"(?=\D|$)(?:[_T ]" + TIME + r")?"
_SUBJECT = r"(?:^|\D)(\d{6})(?:\D|$)"
_IDX = DATE + r"_(\d)$"

# Acquisition ids as stored asset names begin: platform, subject, date, time.
ACQUISITION = r"^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})"
_CLOCK = r"^([01]\d|2[0-3])-[0-5]\d-[0-5]\d$"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def hms(digits6: Column) -> Column:
    """``HHmmss`` digits as ``HH:mm:ss`` (null stays null)."""
    return F.when(digits6.isNotNull(), F.concat_ws(":", F.substring(digits6, 1, 2), F.substring(digits6, 3, 2),
                                                   F.substring(digits6, 5, 2)))


def print_session_id(subject: Column, session_date: Column, idx: Column) -> Column:
    """``<subject>_<yyyy-MM-dd>`` plus ``_<idx>`` when idx > 0; null when a part is null."""
    base = F.concat(F.lpad(subject.cast("string"), 6, "0"), F.lit("_"),
                    F.date_format(session_date, "yyyy-MM-dd"))
    return F.when(idx > 0, F.concat(base, F.lit("_"), idx.cast("string"))).otherwise(base)


KEY_FIELDS = ("subject", "session_date", "acq_time", "idx", "session_id", "reason")


def with_session_key(df: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """Adds ``subject, session_date, acq_time, idx, session_id, reason`` parsed from column ``text``.

    Each step is its own projection so that every regular expression runs
    once per row. Key fields are null whenever ``reason`` (``no_date`` or
    ``no_subject``) is set. ``prefix`` is put before each added name.
    """
    t = F.col(text)
    tmp = [f"__k{i}" for i in range(5)]
    df = df.withColumns({
        tmp[0]: _nonempty(F.regexp_extract(t, _DATE_FIRST, 1)),
        tmp[1]: _nonempty(F.regexp_extract(F.regexp_extract(t, _AFTER_DATE, 1), _TIME_AFTER, 1)),
        tmp[2]: _nonempty(F.regexp_extract(F.regexp_replace(t, _DATE_BLANK, " "), _SUBJECT, 1)).cast("bigint"),
        tmp[3]: F.coalesce(_nonempty(F.regexp_extract(t, _IDX, 1)).cast("int"), F.lit(0)),
    })
    df = df.withColumn(tmp[4], F.try_to_date(F.regexp_replace(F.col(tmp[0]), "-", ""), "yyyyMMdd"))
    reason = (F.when(t.isNull() | F.col(tmp[4]).isNull(), F.lit("no_date"))
              .when(F.col(tmp[2]).isNull(), F.lit("no_subject")))
    df = df.withColumn(prefix + "reason", reason)
    ok = F.col(prefix + "reason").isNull()
    df = df.withColumns({
        prefix + "subject": F.when(ok, F.col(tmp[2])),
        prefix + "session_date": F.when(ok, F.col(tmp[4])),
        prefix + "acq_time": F.when(ok, hms(F.regexp_replace(F.col(tmp[1]), "[-:]", ""))),
        prefix + "idx": F.when(ok, F.col(tmp[3])),
    })
    df = df.withColumn(prefix + "session_id", print_session_id(F.col(prefix + "subject"),
                                                               F.col(prefix + "session_date"), F.col(prefix + "idx")))
    return df.drop(*tmp)


def parse_acquisition(name: Column) -> Column:
    """A struct for names that begin with a real acquisition id, else null.

    Fields: ``acquisition_id`` (the leading id as spelled), ``platform``,
    ``subject``, ``session_date``, ``acq_time`` (``HH:mm:ss``).
    Case counts and nothing is trimmed.
    """
    whole = F.regexp_extract(name, ACQUISITION, 0)
    platform = F.regexp_extract(name, ACQUISITION, 1)
    subject = F.regexp_extract(name, ACQUISITION, 2)
    date_txt = F.regexp_extract(name, ACQUISITION, 3)
    time_txt = F.regexp_extract(name, ACQUISITION, 4)
    session_date = F.try_to_date(date_txt, "yyyy-MM-dd")
    valid = (whole != "") & session_date.isNotNull() & time_txt.rlike(_CLOCK)
    return F.when(valid, F.struct(
        whole.alias("acquisition_id"),
        platform.alias("platform"),
        subject.cast("bigint").alias("subject"),
        session_date.alias("session_date"),
        F.regexp_replace(time_txt, "-", ":").alias("acq_time"),
    ))


def acquisition_id(platform: Column, subject: Column, session_date: Column, acq_time: Column) -> Column:
    """``<platform>_<subject>_<yyyy-MM-dd>_<HH-mm-ss>``."""
    return F.concat_ws("_", platform, F.lpad(subject.cast("string"), 6, "0"),
                       F.date_format(session_date, "yyyy-MM-dd"),
                       F.regexp_replace(acq_time, ":", "-"))
