"""Fragments for the DuckDB reference SQL that documents and tests each query.

Every query module states what it computes as a SQL constant as well; these helpers
keep the engine-specific spellings (case/accent folding, exact decimal rounding,
Unicode stripping) in one place.
"""

from __future__ import annotations

from shoplake.functions.text import WHITESPACE


def sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def fold_key(col: str) -> str:
    """Case- and accent-blind comparison key."""
    return f"lower(strip_accents({col}))"


_WHITESPACE_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def ustrip(col: str) -> str:
    """Strip surrounding Unicode white space."""
    return f"trim({col}, {_WHITESPACE_SQL})"


def avg_half_up(col: str, places: int = 6) -> str:
    """Exact mean of a 2-place decimal column rounded half away from zero to ``places``."""
    scale = 10 ** (places - 2)
    cents = f"(sum({col}) * 100)::HUGEINT"
    return (
        f"(CASE WHEN count({col}) = 0 THEN NULL "
        f"WHEN sum({col}) < 0 THEN -((-{cents} * {scale} * 2 + count({col})) // (2 * count({col}))) "
        f"ELSE (({cents} * {scale} * 2 + count({col})) // (2 * count({col}))) END)::DECIMAL(38,0) "
        f"* 0.{'0' * (places - 1)}1"
    )


def avg_half_even_cents(col: str) -> str:
    """Exact mean of a non-negative 2-place decimal column rounded half to even to cents."""
    cents = f"(sum({col}) * 100)::HUGEINT"
    n = f"count({col})"
    q = f"({cents} // {n})"
    r = f"({cents} % {n})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE ({q} + CASE WHEN 2 * {r} > {n} THEN 1 "
        f"WHEN 2 * {r} = {n} THEN {q} % 2 ELSE 0 END) END)::DECIMAL(38,0) * 0.01"
    )


def whole_days(start: str, end: str) -> str:
    return f"floor(date_diff('second', {start}, {end}) / 86400)::INTEGER"


def month_start(ts: str) -> str:
    return f"date_trunc('month', {ts})::DATE"


LATEST_PURCHASE = "(SELECT max(purchase_date) FROM shop_purchase)"
DISTINCT_LINES = "(SELECT DISTINCT * FROM shop_purchase_item)"
