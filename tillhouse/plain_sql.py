"""Load the DuckDB reference queries that tests use to verify job output.

Each query lives in the ``sql`` folder of its job's package and reads the source tables as views.
A ``$name`` placeholder expands to the common table expressions in ``sources/sql/name.sql``.
"""

import re
from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    statement = (
        (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8").strip()
    )
    return re.sub(
        r"\$([a-z_]+)", lambda match: load_sql("tillhouse.sources", match[1]), statement
    )
