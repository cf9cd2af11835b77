"""Helpers that write DuckDB SQL fragments for the reference SQL of the jobs.

The jobs' reference SQL restates, in plain SQL, what each job returns; tests
run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

import re

_FIELD = re.compile(r"\{(\w+)\}")

# The white-space class of ``expressions.WS_CLASS`` in RE2 syntax.
WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"


def r(expr: str, digits: int) -> str:
    """Round half to even at ``digits`` decimals, as numpy rounds."""
    scale = f"{10 ** digits}.0"
    return f"(round_even(({expr})::DOUBLE * {scale}, 0) / {scale})"


def pct(a: str, b: str, digits: int = 1) -> str:
    return r(f"({a})::DOUBLE * 100.0 / nullif(({b})::DOUBLE, 0)", digits)


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def template(tpl: str, **values: str) -> str:
    """A template with ``{name}`` fields as a SQL ``concat``; NULL fields become ''."""
    parts: list[str] = []
    pos = 0
    for m in _FIELD.finditer(tpl):
        if m.start() > pos:
            parts.append("'" + tpl[pos : m.start()].replace("'", "''") + "'")
        parts.append(f"coalesce(({values[m.group(1)]})::VARCHAR, '')")
        pos = m.end()
    if pos < len(tpl):
        parts.append("'" + tpl[pos:].replace("'", "''") + "'")
    return "concat(" + ", ".join(parts) + ")"


def lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"
