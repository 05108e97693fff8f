"""Declared-table operators on hand-built rows (made up for the tests): constraints, record changes, electrodes."""

from labcat.operators import records as RC


def test_validate_constraints_finds_planted_violations(spark):
    subjects = spark.createDataFrame([(1, "M"), (1, "F"), (2, "X"), (None, "U")], "subject_id bigint, sex string")
    sessions = spark.createDataFrame([("s1", 1), ("s2", 3), ("s3", None)], "session_id string, subject_id bigint")
    rules = [
        {"table": "subjects", "name": "pk", "kind": "primary_key", "columns": ["subject_id"]},
        {"table": "subjects", "name": "sex", "kind": "check", "condition": "sex IN ('M', 'F', 'U')",
         "columns": ["subject_id", "sex"]},
        {"table": "sessions", "name": "fk", "kind": "foreign_key", "columns": ["subject_id"],
         "ref_table": "subjects", "ref_columns": ["subject_id"]},
    ]
    got = {(r.rule, r.key, r.n) for r in RC.validate_constraints(
        {"subjects": subjects, "sessions": sessions}, rules).collect()}
    assert got == {("pk", '{"subject_id":1}', 2), ("pk", "{}", 1), ("sex", '{"subject_id":2,"sex":"X"}', 1),
                   ("fk", '{"subject_id":3}', 1)}


def test_record_changes_delete_then_add(spark):
    t = spark.createDataFrame([("a", 1.0, "x"), ("b", None, "y"), ("c", 3.0, "z")], "k string, v double, note string")
    adds = spark.createDataFrame([("a", 1.0, "x2"), ("d", 4.0, "w")], "k string, v double, note string")
    deletes = spark.createDataFrame([("b", None)], "k string, v double")
    out = RC.apply_record_changes(t, adds, deletes, ["k", "v"])
    assert sorted(map(tuple, out.collect())) == [("a", 1.0, "x2"), ("c", 3.0, "z"), ("d", 4.0, "w")]
    assert RC.read_records(out, k="c").count() == 1
