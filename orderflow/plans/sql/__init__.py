"""Reference SQL (DuckDB dialect) that states what several datasets return.

Each ``<name>.sql`` file is a query over the raw tables registered as views under
their own names, and may name other datasets that have a file here (for example
``silver_orders``); ``reference_sql`` puts those definitions in front as CTEs, in
dependency order.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def available() -> list[str]:
    """Names of all datasets with reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _deps(name: str) -> list[str]:
    body = _body(name)
    return [n for n in available() if n != name and re.search(rf"\b{n}\b", body)]


def reference_sql(name: str) -> str:
    """A self-contained DuckDB query for the dataset ``name``."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n):
            if d not in order:
                visit(d)
                order.append(d)

    visit(name)
    body = _body(name)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in order)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
