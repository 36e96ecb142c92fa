"""Reference SQL that states what a query returns, for testing.

Each ``sql/<query>.sql`` file is a DuckDB query over the tables registered
as views under their own names. Tests run it and compare the result with
the Spark query of the same name.
"""

from __future__ import annotations

import re
from importlib import resources


def complete(sql: str) -> str:
    """Fill in the shared parts that a query names, as in ``{{cleaned_export}}``."""
    shared = resources.files("larder.plans") / "sql" / "shared"
    return re.sub(r"\{\{(\w+)\}\}", lambda named: (shared / f"{named[1]}.sql").read_text().rstrip(), sql)


def reference_sql() -> dict[str, str]:
    """All reference queries, keyed by the query name they check."""
    folder = resources.files("larder.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: complete(entry.read_text())
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
