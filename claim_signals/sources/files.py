"""Exclusion list, analyst extracts and the entity CSV.

Text files are read as text and cast afterwards: nothing is inferred, so
ids with leading zeros stay as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claim_signals import schemas
from claim_signals.sources.spend import strict_month

# Decimal number text: optional sign, digits with optional point and
# fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def ingest_exclusions(exclusion_list: DataFrame) -> DataFrame:
    """The exclusion list under canonical names, bound by column position.

    Values stay exactly as given (no trimming, no conversion).
    """
    if len(exclusion_list.columns) != len(schemas.EXCLUSION_COLUMNS):
        raise ValueError(
            f"exclusion list has {len(exclusion_list.columns)} columns, expected {len(schemas.EXCLUSION_COLUMNS)}"
        )
    return exclusion_list.select(
        *[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(exclusion_list.columns, schemas.EXCLUSION_COLUMNS)]
    )


def read_exclusions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exclusion CSV with its header skipped and columns bound by position."""
    return spark.read.schema(schemas.EXCLUSIONS).option("header", True).option("escape", '"').csv(path)


def clean_paid(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the text extract into rows with a numeric paid amount and rejects.

    The amount is trimmed before it is tested; commas, currency signs,
    words and blanks are not numbers. Zero and negative amounts stay.
    """
    text = F.regexp_replace("total_paid", r"(?U)\A\s+|\s+\z", "")
    ok = F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))
    marked = extract.withColumn("_ok", ok)
    kept = marked.where(F.col("_ok")).select(
        *[text.cast("double").alias(c) if c == "total_paid" else F.col(c) for c in schemas.RAW_PAYMENT_COLUMNS]
    )
    rejects = marked.where(~F.col("_ok")).select(*schemas.RAW_PAYMENT_COLUMNS)
    return kept, rejects


def load_spend_extract(cleaned: DataFrame) -> DataFrame:
    """Cleaned extract rows in the canonical spend layout (no scope filter)."""
    return cleaned.select(
        F.col("billing_provider_npi_num").cast("string").alias("billing_npi"),
        F.col("servicing_provider_npi_num").cast("string").alias("servicing_npi"),
        F.col("hcpcs_code").cast("string").alias("hcpcs_code"),
        strict_month(F.col("claim_from_month")).alias("period"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("county"),
        F.col("total_paid").cast("double").alias("total_paid"),
        F.trim(F.col("total_claims")).cast("long").alias("total_claims"),
        F.trim(F.col("total_unique_beneficiaries")).cast("long").alias("unique_beneficiaries"),
    )


# Null marker of the entity CSV, a control character that text fields don't
# hold; empty text is written as a quoted "".
CSV_NULL = "\x01"


def write_entities(entities: DataFrame, path: str) -> None:
    """Write entity rows (provider column names) as the seven-column entity CSV.

    Nulls are written as ``CSV_NULL`` so that they stay distinct from any text;
    padding, quotes and line breaks in fields are kept.
    """
    out = entities.select(*[F.col(src).alias(header) for header, src in schemas.ENTITY_HEADERS.items()])
    writer = out.write.mode("overwrite").option("header", True).option("nullValue", CSV_NULL).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_entities(spark: SparkSession, path: str) -> DataFrame:
    """Read an entity CSV by header name into provider column names, all text."""
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", CSV_NULL).csv(path)
    return raw.select(*[F.col(header).cast("string").alias(dst) for header, dst in schemas.ENTITY_HEADERS.items()])



# Reference SQL (DuckDB) for the file operators.

INGEST_EXCLUSIONS_SQL = """
SELECT lastname AS last_name, firstname AS first_name, midname AS mid_name, busname AS bus_name,
       general AS general_specialty, specialty, upin, npi, dob, address, city, state, zip,
       excltype AS excl_type, excldate AS excl_date, reindate AS rein_date, waiverdate AS waiver_date,
       wvrstate AS wvr_state
FROM exclusion_list
"""

_CLEANED = r"""
SELECT billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month,
       CAST(trim(total_paid) AS DOUBLE) AS total_paid, total_claims, total_unique_beneficiaries
FROM payment_extract
WHERE regexp_full_match(trim(total_paid), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
"""

CLEAN_PAID_SQL = _CLEANED

LOAD_SPEND_EXTRACT_SQL = f"""
SELECT billing_provider_npi_num AS billing_npi, servicing_provider_npi_num AS servicing_npi, hcpcs_code,
       CAST(strptime(claim_from_month || '-01', '%Y-%m-%d') AS DATE) AS period,
       CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS county, total_paid,
       CAST(trim(total_claims) AS BIGINT) AS total_claims,
       CAST(trim(total_unique_beneficiaries) AS BIGINT) AS unique_beneficiaries
FROM ({_CLEANED})
"""

ENTITY_FILE_ROUNDTRIP_SQL = """
SELECT npi, name, specialty AS taxonomy_desc, city, state, postalcode AS postal_code, orgtype AS org_type
FROM entity_extract
"""
