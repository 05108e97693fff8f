"""Session manifest entries: keyed, validated and split into good and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.functions.keys import print_session_id, with_session_key
from labcat.functions.options import json_object


def manifest_ingest(entries: DataFrame) -> DataFrame:
    """Keys every manifest entry by the session its source path names.

    The entry's own ``idx`` overrides the parsed one. ``is_ephys`` and
    ``is_sync`` come from the (case-sensitive) session type. ``options_valid``
    says whether the options are absent or a JSON object. Entries whose path
    yields no session key keep their row with a ``reason`` and null keys.
    """
    df = with_session_key(entries, "source_path", prefix="_k_")
    keyed = F.col("_k_reason").isNull()
    idx = F.when(keyed, F.coalesce(F.col("idx"), F.col("_k_idx")))
    stype = F.col("session_type")
    return df.select(
        "entry_pos", "manifest_file", "session_type", "project", "source_path",
        F.col("_k_subject").alias("subject"), F.col("_k_session_date").alias("session_date"),
        idx.cast("int").alias("idx"),
        print_session_id(F.col("_k_subject"), F.col("_k_session_date"), idx).alias("session_id"),
        F.col("day"), F.col("ephys_day"), F.col("session_kwargs"), F.col("notes"), F.col("issues"),
        F.coalesce(stype.contains("ephys"), F.lit(False)).alias("is_ephys"),
        F.coalesce(stype.contains("sync") | stype.contains("ephys"), F.lit(False)).alias("is_sync"),
        (F.col("session_kwargs").isNull() | json_object(F.col("session_kwargs")).isNotNull()).alias("options_valid"),
        F.col("_k_reason").alias("reason"),
    )


MANIFEST_INGEST_COLUMNS = ["entry_pos", "session_type", "project", "subject", "session_date", "idx",
                           "session_id", "is_ephys", "is_sync", "options_valid", "reason"]

