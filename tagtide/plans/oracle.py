"""Reference SQL (DuckDB dialect) that states what a query returns, one ``<query>.sql`` file per query.

The files use three placeholders for constants shared with the Spark code: ``{WS}`` (the Unicode
white-space class of tag stripping), ``{TOKFROM}`` / ``{TOKTO}`` (the tokenizer's filter
characters and the spaces replacing them). ``oracle_queries`` fills them in.
"""

from __future__ import annotations

from pathlib import Path

from tagtide.functions.tags import WHITE_SPACE
from tagtide.functions.text import FILTER_CHARS

SQL_DIR = Path(__file__).with_name("sql")


def _sql_string(s: str) -> str:
    """A DuckDB string expression for ``s`` (tab and line feed via chr)."""
    parts, cur = [], ""
    for ch in s:
        if ch in "\t\n":
            if cur:
                parts.append("'" + cur.replace("'", "''") + "'")
                cur = ""
            parts.append(f"chr({ord(ch)})")
        else:
            cur += ch
    if cur:
        parts.append("'" + cur.replace("'", "''") + "'")
    return "(" + " || ".join(parts) + ")"


def fill(sql: str) -> str:
    return (sql.replace("{WS}", WHITE_SPACE)
            .replace("{TOKFROM}", _sql_string(FILTER_CHARS))
            .replace("{TOKTO}", "'" + " " * len(FILTER_CHARS) + "'"))


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named like the tables."""
    return {p.stem: fill(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
