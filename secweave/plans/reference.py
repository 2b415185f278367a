"""Reference SQL kept beside the plans: DuckDB statements over the landed tables,
registered as views under their table names, stating what a query returns.
They are used to test the Spark plans; they never run inside a job.  A statement may
name another one as ``{{name}}``, which is replaced by that statement, so a derived
query states only its own step."""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str | None:
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _included(m.group(1)), text)


def _included(name: str) -> str:
    sql = reference_sql(name)
    if sql is None:
        raise KeyError(f"reference SQL {name!r} is missing")
    return "\n".join(line for line in sql.splitlines() if not line.startswith("--"))


def reference_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
