"""Named queries over a folder of tables.

Each query is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` (``<base_dir>/<table>.parquet``) and applies
the operators; nothing runs until the result is acted on, except the few
scalar statistics some operators inline as constants.
"""

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql_names() -> list[str]:
    """Queries that have a reference SQL statement (DuckDB dialect)."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``: the same result stated in SQL over
    the tables registered as views under their names."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
