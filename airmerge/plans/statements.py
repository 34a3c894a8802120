"""Reference SQL implementations of the jobs, in DuckDB's dialect.

They are written for clarity, with nested loops and whole-flight windows, and serve as an
independent check of the jobs. Each ``.sql`` file reads the raw tables and the dependencies declared
in its ``-- Uses:`` line. ``{{name}}`` inlines a whole statement, so it can run over other tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parents[1]

# Jobs that are alternative implementations of a statement with a different name.
STATEMENT_ALIASES = {
    "merge_csv_export": "campaign_merge",
    "bucketed_instrument_merge": "campaign_merge",
    "stream_live_merge": "campaign_merge",
    "stream_core_resample": "core_resample",
    "stream_nox_detection": "nox_buckets",
    "stream_particle_ingest": "particle_means",
    "stream_instrument_join": "core_with_gas",
    "stream_current_files": "current_files_with_superseded",
    "stream_airborne_sessions": "airborne_sessions",
    "stream_region_coverage": "region_coverage",
}


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _PACKAGE.rglob("*.sql")
    }


def list_statement_names() -> list[str]:
    """List the jobs and intermediate tables that have a SQL statement."""
    return sorted([*_load_sql_files(), *STATEMENT_ALIASES])


def _resolve_dependencies(query: str) -> list[str]:
    """List a query's transitive dependencies in topological order."""
    lines = re.findall(r"^-- Uses: (.+)$", query, flags=re.MULTILINE)
    names = [name for line in lines for name in line.split(", ")]
    return list(
        dict.fromkeys(
            dep
            for name in names
            for dep in [*_resolve_dependencies(_load_sql_files()[name]), name]
        )
    )


def compose_query(query: str) -> str:
    """Make a query self-contained by prepending its dependencies as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_load_sql_files()[dep]})"
        for dep in _resolve_dependencies(query)
    ]
    query = re.sub(r"\{\{(\w+)\}\}", lambda match: build_statement(match[1]), query)
    ctes_sql = ",\n".join([*ctes, f"result AS MATERIALIZED (\n{query})"])
    return f"WITH {ctes_sql}\nSELECT * FROM result"


def build_statement(name: str) -> str:
    """Build a query for a job or intermediate table that depends only on the raw tables."""
    return compose_query(_load_sql_files()[STATEMENT_ALIASES.get(name, name)])
