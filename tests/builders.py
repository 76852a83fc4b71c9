"""Small hand-built tables for boundary tests. All ids and names are made up."""

import datetime as dt

from claim_signals import schemas
from claim_signals.sources.spend import canonical_spend

AS_OF = dt.datetime(2025, 1, 1)


def payments(spark, rows):
    """rows: (billing, code, month 'YYYY-MM', paid, claims, beneficiaries[, servicing])."""
    full = []
    for r in rows:
        billing, code, month, paid, claims, benes = r[:6]
        servicing = r[6] if len(r) > 6 else None
        full.append((billing, servicing, code, month, None if paid is None else float(paid), claims, benes))
    return spark.createDataFrame(full, schemas.RAW_PAYMENTS)


def spend(spark, rows):
    return canonical_spend(payments(spark, rows))


def providers(spark, rows):
    """rows: (npi, name, taxonomy_desc[, auth_official_name[, is_excluded]])."""
    full = []
    for r in rows:
        npi, name, tax = r[:3]
        official = r[3] if len(r) > 3 else None
        excluded = r[4] if len(r) > 4 else False
        full.append(
            (npi, name, tax, "NPI-2", "CITY", "OR", "97301", excluded, 0.0, official, None, None,
             None, None, None, None, AS_OF)
        )
    return spark.createDataFrame(full, schemas.PROVIDERS)
