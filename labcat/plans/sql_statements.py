"""DuckDB SQL that states what some jobs return, kept beside the jobs.

Each ``sql/<job>.sql`` file reads the snapshot tables as views named after
them. A line ``-- include: _part`` pulls in the shared common table
expressions of ``sql/_part.sql``. Tests compare the Spark jobs with these
statements.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^-- include: (_\w+)\s*$", re.M)


def statements() -> dict[str, str]:
    folder = resources.files("labcat.plans") / "sql"
    files = {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
    expand = lambda text: _INCLUDE.sub(lambda m: files[m.group(1)], text)
    return {name: expand(text) for name, text in files.items() if not name.startswith("_")}
