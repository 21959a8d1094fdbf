"""Reference SQL (DuckDB dialect) stating what each job returns.

The ``.sql`` files in ``sql/`` read the input tables under their own names.
Shared steps are files too (cleaned rows, features, current versions, reject reasons, the
exploration view, exploded boxes and detected violations); a query file uses
them by name and :func:`reference_sql` prepends the ones it needs as CTEs.
These are tests of the Spark jobs, not part of them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# CTE name -> file, in dependency order.
SHARED_STEPS = {
    "cleaned": "cleaned_violations",
    "featured": "featured_violations",
    "current_versions": "current_violation_versions",
    "reasons": "raw_reject_reasons",
    "explored": "exploration_view_rows",
    "boxes": "box_rows",
    "violations": "detected_box_violations",
}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _uses(sql: str, cte: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{cte}\b", sql) is not None


def reference_sql(name: str) -> str:
    """The self-contained SQL of ``sql/<name>.sql`` with its shared steps as CTEs."""
    body = _text(name)
    needed: list[str] = []

    def need(sql: str) -> None:
        for cte, file in SHARED_STEPS.items():
            if cte not in needed and _uses(sql, cte):
                need(_text(file))
                needed.append(cte)

    need(body)
    ordered = [c for c in SHARED_STEPS if c in needed]
    if not ordered:
        return body
    ctes = ",\n".join(f"{c} AS (\n{_text(SHARED_STEPS[c])}\n)" for c in ordered)
    if re.match(r"(?is)^(--[^\n]*\n\s*)*WITH\s", body):
        # The query has CTEs of its own: continue the same WITH list.
        head, rest = re.split(r"(?i)\bWITH\s", body, maxsplit=1)
        return f"{head}WITH {ctes},\n{rest}"
    return f"WITH {ctes}\n{body}"
