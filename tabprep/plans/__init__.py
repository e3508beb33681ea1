"""The four workloads as jobs: marketplace, games, churn, venues, plus text.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the named
Parquet tables under ``base_dir``. Some jobs have a SQL statement beside them
(``<job>.sql``) that states the same result over the same tables; the tests
run it on DuckDB and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def result_sql(name: str) -> str | None:
    """The SQL statement stored beside job ``name``, if there is one.

    A statement that reads the result of another job names it on a line
    ``-- needs: other`` and gets that job's statement as a common table
    expression of the same name.
    """
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    needs = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs += [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
    if not needs:
        return text
    ctes = ", ".join(f"{n} AS ({result_sql(n)})" for n in needs)
    return f"WITH {ctes} SELECT * FROM ({text}) AS result"


def result_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
