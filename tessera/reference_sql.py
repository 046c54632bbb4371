"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each query's SQL lives in a ``.sql`` file beside the code that computes it,
named after the query.  Sales and clinical queries are written against
shared table definitions (``sales_tables.sql``, ``clinical_tables.sql``):
the query file either is a plain ``SELECT`` or continues that ``WITH`` list
with further common table expressions.  ``<ws>`` in a file stands for the
white-space character class below.  The input tables are expected as views
named like the input tables (``order_extract``, ``stage_labs``, ...).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent / "plans"

# The characters Python's str.strip() treats as white space, as an RE2 class.
WS_RE2 = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
          r"\x{202F}\x{205F}\x{3000}]")

_GROUPS = {
    "sales": "sales_tables.sql",
    "clinical": "clinical_tables.sql",
    "assistant": None,
}


def _compose(base: str | None, body: str) -> str:
    if base is None:
        return body
    body = body.strip()
    if body.startswith(","):
        return base.rstrip() + "\n" + body
    return base.rstrip() + "\n" + body


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB SQL text."""
    out = {}
    for group, base_name in _GROUPS.items():
        folder = _ROOT / group / "sql"
        base = (folder / base_name).read_text() if base_name else None
        for path in sorted(folder.glob("*.sql")):
            if path.name == base_name:
                continue
            out[path.stem] = _compose(base, path.read_text()).replace("<ws>", WS_RE2)
    return out
