"""Session catalog analytics on Spark.

Every operator takes and returns DataFrames. Inputs are catalog snapshots
(session manifests, asset catalogs, object-store inventories, job records,
queues and logs, spreadsheet cells); outputs are keyed tables that answer
"which sessions exist, which assets belong to them, which files play which
role, which jobs failed and what work is outstanding" for all sessions at
once.
"""

from labcat.config import CatalogConfig, DEFAULT_CONFIG

__all__ = ["CatalogConfig", "DEFAULT_CONFIG"]
