"""Session keys parsed from every spelling, including rows that must not parse.

The names and ids below are made up for the tests.
"""

import datetime as dt

from labcat.functions.keys import with_session_key

D = dt.date

CASES = [
    # input, subject, date, time, idx, session_id, reason
    ("ecephys_600042_2022-10-06_10-13-20", 600042, D(2022, 10, 6), "10:13:20", 0, "600042_2022-10-06", None),
    ("//lab-share/recordings/DynamicRouting/DRpilot_600042_20221003", 600042, D(2022, 10, 3), None, 0,
     "600042_2022-10-03", None),
    ("//lab-share/recordings/DynamicRouting/2022-10-06_10-13-20_600042", 600042, D(2022, 10, 6), "10:13:20", 0,
     "600042_2022-10-06", None),
    ("600042_2022-10-06_1", 600042, D(2022, 10, 6), None, 1, "600042_2022-10-06_1", None),
    ("600042_20221006", 600042, D(2022, 10, 6), None, 0, "600042_2022-10-06", None),
    ("ecephys_600042_2022-10-06_10-13-20_sorted_2023-01-02_03-04-05", 600042, D(2022, 10, 6), "10:13:20", 0,
     "600042_2022-10-06", None),
    ("behavior_600042_2022-10-06T10:13:20", 600042, D(2022, 10, 6), "10:13:20", 0, "600042_2022-10-06", None),
    ("600042_2022-02-30", None, None, None, None, None, "no_date"),
    ("no date here 600042", None, None, None, None, None, "no_date"),
    ("2022-10-06_only", None, None, None, None, None, "no_subject"),
    ("1600042_2022-10-06", None, None, None, None, None, "no_subject"),
    ("", None, None, None, None, None, "no_date"),
]


def test_session_key_vectors(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "input string")
    out = {r["input"]: r for r in with_session_key(df, "input").collect()}
    for text, subject, date, time, idx, sid, reason in CASES:
        r = out[text]
        assert (r.subject, r.session_date, r.acq_time, r.idx, r.session_id, r.reason) == \
            (subject, date, time, idx, sid, reason), text


def test_null_input_has_no_date(spark):
    df = spark.createDataFrame([(None,)], "input string")
    r = with_session_key(df, "input").first()
    assert r.reason == "no_date" and r.session_id is None
