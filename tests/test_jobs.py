"""Failure reasons and log mining on hand-built jobs; log texts are made up for the tests."""

from labcat.operators import jobs as J
from labcat.sources.tables import SCHEMAS


def _jobs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["computations"])


def test_every_error_reason(spark):
    c = _jobs(spark, [
        ("f", "n", 1, 1, "failed", None, None, None),
        ("e", "n", 1, 1, "completed", "failed", True, ["output", "nwb"]),
        ("h", "n", 1, 1, "completed", "succeeded", False, ["output", "nwb"]),
        ("hn", "n", 1, 1, "completed", "succeeded", None, ["output", "nwb"]),
        ("b0", "n", 1, 1, "completed", "succeeded", True, []),
        ("b1", "n", 1, 1, "completed", "succeeded", True, ["output"]),
        ("b2", "n", 1, 1, "completed", "succeeded", True, ["output", "nextflow"]),
        ("o", "n", 1, 1, "completed", "succeeded", True, ["output", "x"]),
        ("t", "n", 1, 1, "completed", "succeeded", True, ["output", "x"]),
        ("c", "n", 1, 1, "completed", "succeeded", True, ["output", "x"]),
        ("s", "n", 1, 1, "completed", "succeeded", True, ["output", "x"]),
        ("s2", "n", 1, 1, "completed", "succeeded", True, ["output", "nwb"]),
        ("cuda", "n", 1, 1, "completed", "succeeded", True, ["output", "x"]),
        ("nolog", "n", 1, 1, "completed", "succeeded", True, ["output", "x"]),
        ("run", "n", 1, 1, "running", None, None, None),
        ("nullres", "n", 1, 1, "completed", "succeeded", True, None),
    ])
    logs = spark.createDataFrame([
        ("o", "step\nOut of memory.\n"), ("t", "Traceback (most recent call last)\n"), ("c", "Command error:\n x"),
        ("s", "Sorting with Kilosort\nN E X T F L O W"), ("s2", "sorting kilosort n e x t f l o w"),
        ("cuda", "The CUDA error was: boom"), ("nullres", "Out of memory."),
    ], "job_id string, text string")
    got = {r.job_id: r.reason for r in J.job_error_reasons(c, logs).collect()}
    assert got == {"f": "state_failed", "e": "end_failed", "h": "no_results", "b0": "bad_results",
                   "b1": "bad_results", "b2": "bad_results", "o": "out_of_memory", "t": "traceback",
                   "c": "command_error", "s": "sorting_no_nwb"}


def test_skipped_probes_in_log_order(spark):
    marker = J.SKIP_MARKER
    logs = spark.createDataFrame([
        ("a", f"PREPROCESSING ProbeB\n{marker}\nPREPROCESSING x PREPROCESSING probe_C\n{marker}\nPREPROCESSING ProbeD"),
        ("b", f"PREPROCESSING ProbeA {marker} no marker here {marker} PREPROCESSING ProbeA {marker}"),
        ("c", ""),
        ("d", "PREPROCESSING ProbeA"),
    ], "job_id string, text string")
    got = {r.job_id: r.skipped for r in J.skipped_probes(logs).collect()}
    assert got == {"a": "BC", "b": "AA", "c": "", "d": ""}


def test_ledger_keys_and_supersession(spark):
    led = spark.createDataFrame([
        ("sorting", "600042_20221006", 1, None),
        ("sorting", "600042_2022-10-06", 2, ("j", "n", 1, 2, "running", None, None)),
        ("sorting", "junk", 3, None),
    ], SCHEMAS["job_ledger"])
    out = {r.queue_pos: r for r in J.ledger_ingest(led).collect()}
    assert out[1].canonical_session_id == out[2].canonical_session_id == "600042_2022-10-06"
    assert (out[1].is_superseded, out[2].is_superseded, out[3].is_superseded) == (True, False, False)
    assert (out[1].is_queued, out[2].job_state, out[3].canonical_session_id) == (True, "running", None)
