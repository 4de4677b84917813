"""Reference SQL for the reports, in a plain form (range joins, correlated
subqueries, a step-by-step recursive fold), written for DuckDB over the same
tables registered as views under their table names. The tests compare each
Spark report with its SQL. `{name}` in one query stands for another one."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Report name to its reference SQL."""
    written = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

    def whole(sql: str) -> str:
        return re.sub(r"\{([a-z_]+)\}", lambda name: f"(\n{whole(written[name[1]])}\n)", sql)

    return {name: whole(sql) for name, sql in written.items()}
