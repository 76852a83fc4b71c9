"""Saving DataFrames as the canonical tables.

A DataFrame is conformed to its table's declared schema first: columns it
omits take the table's default (``is_excluded`` false, ``risk_score`` 0.0,
time stamps the run time) or null, and every column is cast to its declared
type. Tables are then replaced or appended to; the spend table is
partitioned by month. ``replace_table`` publishes a new version of a stored table,
``save_table`` writes to a path of the caller's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals import schemas
from claim_signals.functions.exprs import run_time
from claim_signals.sources.spend import SPEND_ORDER, write_spend
from claim_signals.sources.tables import publish

TABLE_SCHEMAS = {
    "spend": schemas.SPEND,
    "providers": schemas.PROVIDERS,
    "flags": schemas.FLAGS,
    "exclusions": schemas.EXCLUSIONS,
    "benchmarks": schemas.BENCHMARKS,
}

COLUMN_DEFAULTS = {"is_excluded": False, "risk_score": 0.0}
RUN_TIME_COLUMNS = {"last_updated", "detected_at"}


def conform(df: DataFrame, table: str, as_of: dt.datetime | None = None) -> DataFrame:
    """``df`` in the column order and types of ``table``, omitted columns filled."""
    cols = []
    for f in TABLE_SCHEMAS[table].fields:
        if f.name in df.columns:
            c = F.col(f.name)
        elif f.name in COLUMN_DEFAULTS:
            c = F.lit(COLUMN_DEFAULTS[f.name])
        elif f.name in RUN_TIME_COLUMNS and as_of is not None:
            c = run_time(as_of)
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def replace_table(df: DataFrame, table: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Make ``df`` the current content of a canonical table, spend with a folder per month; returns it read back."""
    return publish(conform(df, table, as_of), table, SPEND_ORDER if table == "spend" else ())


def save_table(df: DataFrame, table: str, path: str, mode: str = "overwrite",
               as_of: dt.datetime | None = None) -> None:
    """Replace (``mode='overwrite'``) or extend (``mode='append'``) a table at ``path``.

    The path must not be one the DataFrame is being read from.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    out = conform(df, table, as_of)
    if table == "spend" and mode == "overwrite":
        write_spend(out, path)
    elif table == "spend":
        out.sortWithinPartitions("period", "billing_npi").write.mode("append").partitionBy("period").parquet(path)
    else:
        out.write.mode(mode).parquet(path)
