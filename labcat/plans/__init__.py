"""Named jobs over a snapshot folder: each takes ``(spark, root)`` and returns a DataFrame."""
