"""Text builders for reference SQL (DuckDB dialect) used to test queries.

They mirror :mod:`claim_signals.functions.exprs` so that reference SQL and
Spark code format numbers the same way.
"""

from __future__ import annotations


def sql_fmt(expr: str, places: int) -> str:
    """Fixed-point text of ``expr`` rounded half away from zero."""
    scale = f"{float(10**places)}"
    return (
        f"CAST(CAST(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} "
        f"AS DECIMAL(38,{places})) AS VARCHAR)"
    )


def sql_money_sum(expr: str) -> str:
    """Exact sum of a dollar column through integer cents."""
    return f"(CAST(SUM(CAST(round({expr} * 100) AS BIGINT)) AS DOUBLE) / 100.0)"
