"""Declared schemas of the canonical and raw tables.

Ids and codes are always text: NPIs keep their leading zeros and are never
inferred as numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

SPEND = T.StructType(
    [
        T.StructField("billing_npi", S),
        T.StructField("servicing_npi", S),
        T.StructField("hcpcs_code", S),
        T.StructField("period", T.DateType()),
        T.StructField("state", S),
        T.StructField("county", S),
        T.StructField("total_paid", T.DoubleType()),
        T.StructField("total_claims", T.LongType()),
        T.StructField("unique_beneficiaries", T.LongType()),
    ]
)
SPEND_COLUMNS = SPEND.fieldNames()

# The national spend file as released (binding by header name).
RAW_PAYMENTS = T.StructType(
    [
        T.StructField("billing_provider_npi_num", S),
        T.StructField("servicing_provider_npi_num", S),
        T.StructField("hcpcs_code", S),
        T.StructField("claim_from_month", S),
        T.StructField("total_paid", T.DoubleType()),
        T.StructField("total_claims", T.LongType()),
        T.StructField("total_unique_beneficiaries", T.LongType()),
    ]
)
RAW_PAYMENT_COLUMNS = RAW_PAYMENTS.fieldNames()

# The analyst's spend extract, every field kept as text.
TEXT_PAYMENTS = T.StructType([T.StructField(f.name, S) for f in RAW_PAYMENTS.fields])

PROVIDERS = T.StructType(
    [
        T.StructField("npi", S),
        T.StructField("name", S),
        T.StructField("taxonomy_desc", S),
        T.StructField("org_type", S),
        T.StructField("city", S),
        T.StructField("state", S),
        T.StructField("postal_code", S),
        T.StructField("is_excluded", T.BooleanType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("auth_official_name", S),
        T.StructField("auth_official_title", S),
        T.StructField("auth_official_phone", S),
        T.StructField("mailing_address", S),
        T.StructField("mailing_city", S),
        T.StructField("mailing_state", S),
        T.StructField("mailing_zip", S),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)
PROVIDER_COLUMNS = PROVIDERS.fieldNames()

# Attributes that registry enrichment overwrites.
REGISTRY_ATTRIBUTES = [
    "name",
    "taxonomy_desc",
    "org_type",
    "city",
    "state",
    "postal_code",
    "auth_official_name",
    "auth_official_title",
    "auth_official_phone",
    "mailing_address",
    "mailing_city",
    "mailing_state",
    "mailing_zip",
]

FLAGS = T.StructType(
    [
        T.StructField("npi", S),
        T.StructField("flag_type", S),
        T.StructField("flag_score", T.DoubleType()),
        T.StructField("reason", S),
        T.StructField("detected_at", T.TimestampNTZType()),
    ]
)
FLAG_COLUMNS = FLAGS.fieldNames()

# Exclusion list columns in file order; the file is bound by position.
EXCLUSION_COLUMNS = [
    "last_name",
    "first_name",
    "mid_name",
    "bus_name",
    "general_specialty",
    "specialty",
    "upin",
    "npi",
    "dob",
    "address",
    "city",
    "state",
    "zip",
    "excl_type",
    "excl_date",
    "rein_date",
    "waiver_date",
    "wvr_state",
]
EXCLUSIONS = T.StructType([T.StructField(c, S) for c in EXCLUSION_COLUMNS])

BENCHMARKS = T.StructType(
    [
        T.StructField("taxonomy_desc", S),
        T.StructField("period", T.DateType()),
        T.StructField("hcpcs_code", S),
        T.StructField("avg_price_per_claim", T.DoubleType()),
        T.StructField("stddev_price_per_claim", T.DoubleType()),
        T.StructField("total_peer_claims", T.LongType()),
        T.StructField("peer_count", T.LongType()),
    ]
)

# Entity CSV headers and the provider columns they map to.
ENTITY_HEADERS = {
    "NPI": "npi",
    "Name": "name",
    "Specialty": "taxonomy_desc",
    "City": "city",
    "State": "state",
    "PostalCode": "postal_code",
    "OrgType": "org_type",
}

REGISTRY = T.StructType([T.StructField("npi", S), T.StructField("payload", S)])
