"""Expected-result SQL (DuckDB dialect) stating what the batch queries return.

Each ``<query>.sql`` file here is an independent formulation of one query
over the raw input tables; the test suite runs it in DuckDB and compares the
result with the Spark job.  Shared definitions (distinct typed actions,
session transitions, parsed ad clicks) are common table expressions in the
``_*.sql`` files and are prefixed to every query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDES = ("_raw.sql", "_actions.sql", "_transitions.sql", "_adlog.sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.name.startswith("_"))


def expected_sql(name: str) -> str:
    """One self-contained SELECT: the shared definitions as CTEs, then the query."""
    ctes = ",\n".join(_strip_comments((_HERE / p).read_text()) for p in _PRELUDES)
    body = _strip_comments((_HERE / f"{name}.sql").read_text())
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
