"""Maintaining the provider dimension.

Parquet tables are not updated in place: every operator here returns a new
provider snapshot built with joins (update = left join, insert-or-replace =
full outer join, insert-if-absent = anti join), which the caller writes to
a new path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals import schemas
from claim_signals.functions.exprs import run_time
from claim_signals.operators.investigate import listed_ids
from claim_signals.params import DEFAULT_PARAMS, ScreeningParams


def _as_of(as_of: dt.datetime):
    return run_time(as_of)


def conform_providers(providers: DataFrame) -> DataFrame:
    """Providers in the canonical column order and types; missing columns are null."""
    cols = []
    for f in schemas.PROVIDERS.fields:
        c = F.col(f.name) if f.name in providers.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return providers.select(*cols)


def enrichment_queue(providers: DataFrame, flags: DataFrame, params: ScreeningParams = DEFAULT_PARAMS,
                     n: int | None = None) -> DataFrame:
    """Providers without an authorised official, most-flagged first, ties by NPI."""
    counts = flags.where(F.col("npi").isNotNull()).groupBy("npi").agg(F.count(F.lit(1)).alias("flag_count"))
    queue = (
        providers.where(F.col("auth_official_name").isNull())
        .select("npi")
        .join(counts, "npi", "left")
        .withColumn("flag_count", F.coalesce(F.col("flag_count"), F.lit(0).cast("long")))
    )
    return queue.orderBy(F.col("flag_count").desc(), F.col("npi").asc()).limit(n or params.queue_size)


def apply_enrichment(providers: DataFrame, details: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Overwrite the thirteen registry attributes of matched providers.

    Nulls in ``details`` overwrite too; ``is_excluded``, ``risk_score`` and
    unmatched rows are left alone, and no row is added.
    """
    d = details.select(F.col("npi").alias("_d_npi"), *[F.col(c).alias(f"_d_{c}") for c in schemas.REGISTRY_ATTRIBUTES])
    j = conform_providers(providers).join(d, F.col("npi") == F.col("_d_npi"), "left")
    matched = F.col("_d_npi").isNotNull()
    cols = []
    for name in schemas.PROVIDER_COLUMNS:
        if name in schemas.REGISTRY_ATTRIBUTES:
            cols.append(F.when(matched, F.col(f"_d_{name}")).otherwise(F.col(name)).alias(name))
        elif name == "last_updated":
            cols.append(F.when(matched, _as_of(as_of)).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return j.select(*cols)


ENTITY_FIELDS = {
    "name": "name",
    "taxonomy_desc": "specialty",
    "city": "city",
    "state": "state",
    "postal_code": "postalcode",
    "org_type": "orgtype",
}


def upsert_providers(providers: DataFrame, entities: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Insert or update providers from an entity file, bound by column name.

    Matched rows take the six entity values (nulls included) and keep their
    other columns; new NPIs become rows with defaults.
    """
    e = entities.select("npi", *ENTITY_FIELDS.values()).distinct()
    e = e.select(F.col("npi").alias("_e_npi"), *[F.col(src).alias(f"_e_{dst}") for dst, src in ENTITY_FIELDS.items()])
    p = conform_providers(providers).withColumn("_p_present", F.lit(True))
    j = p.join(e, F.col("npi") == F.col("_e_npi"), "full_outer")
    from_entity = F.col("_e_npi").isNotNull()
    new_row = F.col("_p_present").isNull()
    cols = []
    for name in schemas.PROVIDER_COLUMNS:
        if name == "npi":
            cols.append(F.coalesce(F.col("npi"), F.col("_e_npi")).alias("npi"))
        elif name in ENTITY_FIELDS:
            cols.append(F.when(from_entity, F.col(f"_e_{name}")).otherwise(F.col(name)).alias(name))
        elif name == "is_excluded":
            cols.append(F.when(new_row, F.lit(False)).otherwise(F.col(name)).alias(name))
        elif name == "risk_score":
            cols.append(F.when(new_row, F.lit(0.0)).otherwise(F.col(name)).alias(name))
        elif name == "last_updated":
            cols.append(F.when(new_row, _as_of(as_of)).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return j.select(*cols)


def backfill_providers(providers: DataFrame, ids: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add a stub row (defaults, other columns null) for each new NPI in ``ids``.

    Existing rows are never altered, so a second run adds nothing.
    """
    base = conform_providers(providers)
    fresh = (
        ids.select(F.col("npi").cast("string").alias("npi"))
        .where(F.col("npi").isNotNull())
        .distinct()
        .join(base.select("npi"), "npi", "left_anti")
        .select("npi", F.lit(False).alias("is_excluded"), F.lit(0.0).alias("risk_score"),
                _as_of(as_of).alias("last_updated"))
    )
    return base.unionByName(conform_providers(fresh))


def mark_excluded(providers: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Set ``is_excluded`` for listed NPIs; earlier marks are never cleared.

    The listed ids are de-duplicated before the join, so an NPI listed twice
    adds no rows.
    """
    ids = listed_ids(exclusions).select(F.col("npi").alias("_x_npi")).distinct()
    j = conform_providers(providers).join(ids, F.col("npi") == F.col("_x_npi"), "left")
    marked = F.coalesce(F.col("is_excluded"), F.lit(False)) | F.col("_x_npi").isNotNull()
    return j.select(*[marked.alias(c) if c == "is_excluded" else F.col(c) for c in schemas.PROVIDER_COLUMNS])


# Reference SQL (DuckDB) for the provider operators.

MARK_EXCLUDED_SQL = """
SELECT npi,
       is_excluded OR npi IN (SELECT npi FROM exclusion_list WHERE npi IS NOT NULL AND npi <> '0') AS is_excluded
FROM providers
"""

ENRICHMENT_QUEUE_SQL = """
SELECT p.npi, COALESCE(fc.c, 0) AS flag_count
FROM providers p
LEFT JOIN (SELECT npi, COUNT(*) AS c FROM risk_flags WHERE npi IS NOT NULL GROUP BY 1) fc ON fc.npi = p.npi
WHERE p.auth_official_name IS NULL
ORDER BY flag_count DESC, p.npi
LIMIT 100
"""


def upsert_providers_sql(as_of: str) -> str:
    """Reference SQL for :func:`upsert_providers` with run time ``as_of``."""
    return f"""
WITH e AS (SELECT DISTINCT npi, name, specialty, city, state, postalcode, orgtype FROM entity_extract)
SELECT COALESCE(p.npi, e.npi) AS npi,
       CASE WHEN e.npi IS NOT NULL THEN e.name ELSE p.name END AS name,
       CASE WHEN e.npi IS NOT NULL THEN e.specialty ELSE p.taxonomy_desc END AS taxonomy_desc,
       CASE WHEN e.npi IS NOT NULL THEN e.orgtype ELSE p.org_type END AS org_type,
       CASE WHEN e.npi IS NOT NULL THEN e.city ELSE p.city END AS city,
       CASE WHEN e.npi IS NOT NULL THEN e.state ELSE p.state END AS state,
       CASE WHEN e.npi IS NOT NULL THEN e.postalcode ELSE p.postal_code END AS postal_code,
       CASE WHEN p.npi IS NULL THEN false ELSE p.is_excluded END AS is_excluded,
       CASE WHEN p.npi IS NULL THEN 0.0 ELSE p.risk_score END AS risk_score,
       p.auth_official_name,
       CASE WHEN p.npi IS NULL THEN TIMESTAMP '{as_of}' ELSE p.last_updated END AS last_updated
FROM providers p FULL OUTER JOIN e ON p.npi = e.npi
"""


def backfill_providers_sql(as_of: str) -> str:
    """Reference SQL for :func:`backfill_providers` with run time ``as_of``."""
    return f"""
SELECT npi, name, taxonomy_desc, is_excluded, risk_score, last_updated FROM providers
UNION ALL
SELECT DISTINCT billing_provider_npi_num, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), false, 0.0,
       TIMESTAMP '{as_of}'
FROM payments
WHERE billing_provider_npi_num IS NOT NULL AND billing_provider_npi_num NOT IN (SELECT npi FROM providers)
"""
