"""Plain-SQL statements of what some queries return, for testing them.

Each ``sql/<query>.sql`` file states one query's result in SQL over the
landed tables registered as views under their own names (DuckDB dialect).
The tests run the SQL and the Spark job on the same tables and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def statements() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
