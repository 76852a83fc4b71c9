"""Provider registry documents: scope discovery, flattening and quarantine.

Each registry row holds the JSON answer the registry gave for one NPI. The
payload is parsed once into a VARIANT, which keeps the difference between a
missing key (filled with ``Unknown``) and an explicit JSON null (kept null).
All of it is JVM-side expressions over a table of documents: no per-row
service calls and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

def _get(v: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def _text_or_unknown(v: Column, path: str) -> Column:
    """Text at ``path``: ``Unknown`` when the key (or its parent) is missing,
    null when it holds JSON null."""
    raw = F.try_variant_get(v, path, "variant")
    return F.when(raw.isNull(), F.lit(UNKNOWN)).when(F.is_variant_null(raw), F.lit(None)).otherwise(
        F.try_variant_get(raw, "$", "string")
    )


def _pick(arr: Column, field: str, wanted: str) -> Column:
    """First element whose ``field`` equals ``wanted``, else the first element."""
    match = F.filter(arr, lambda a: F.try_variant_get(a, f"$.{field}", "string") == F.lit(wanted))
    return F.coalesce(F.try_element_at(match, F.lit(1)), F.try_element_at(arr, F.lit(1)))


def _person(first: Column, last: Column) -> Column:
    return F.trim(F.concat_ws(" ", first, last))


def parse_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with the parsed document and the first result.

    ``_cause`` names why a row yields no record: ``null_payload``,
    ``unparseable`` or ``no_results`` (missing or empty results); it is null
    for usable rows.
    """
    registry.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # JSON allows a repeated key; the last one counts
    doc = F.try_parse_json(F.col("payload"))
    parsed = registry.select("npi", "payload", doc.alias("_doc"))
    results = F.try_variant_get(F.col("_doc"), "$.results", "array<variant>")
    cause = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(F.col("_doc").isNull(), F.lit("unparseable"))
        .when(results.isNull() | (F.size(results) == 0), F.lit("no_results"))
    )
    return parsed.select("npi", "_doc", results.alias("_results"), cause.alias("_cause"))


def flatten_registry(registry: DataFrame) -> DataFrame:
    """One flat provider record per usable registry document (first result).

    * ``name``: organisation name if non-empty, else trimmed "first last".
    * ``taxonomy_desc``: first primary taxonomy, else the first one.
    * ``city``/``state``/``postal_code``: first LOCATION address, else the first.
    * mailing fields: first MAILING address, else the first; null if none.
    """
    parsed = parse_registry(registry).where(F.col("_cause").isNull())
    r = F.col("_r")
    rows = parsed.select("npi", F.element_at("_results", 1).alias("_r"))
    taxonomies = F.try_variant_get(r, "$.taxonomies", "array<variant>")
    addresses = F.try_variant_get(r, "$.addresses", "array<variant>")
    rows = rows.select(
        "npi",
        "_r",
        F.filter(
            taxonomies, lambda t: F.coalesce(F.try_variant_get(t, "$.primary", "boolean"), F.lit(False))
        ).alias("_primary"),
        taxonomies.alias("_tax"),
        _pick(addresses, "address_purpose", "LOCATION").alias("_loc"),
        _pick(addresses, "address_purpose", "MAILING").alias("_mail"),
    )
    tax = F.coalesce(F.try_element_at(F.col("_primary"), F.lit(1)), F.try_element_at(F.col("_tax"), F.lit(1)))
    org = _get(r, "$.basic.organization_name")
    name = F.when(org.isNotNull() & (org != F.lit("")), org).otherwise(
        _person(_get(r, "$.basic.first_name"), _get(r, "$.basic.last_name"))
    )
    official = _person(
        _get(r, "$.basic.authorized_official_first_name"), _get(r, "$.basic.authorized_official_last_name")
    )
    loc, mail = F.col("_loc"), F.col("_mail")
    return rows.select(
        "npi",
        name.alias("name"),
        F.when(tax.isNull(), F.lit(UNKNOWN)).otherwise(_text_or_unknown(tax, "$.desc")).alias("taxonomy_desc"),
        _text_or_unknown(r, "$.enumeration_type").alias("org_type"),
        F.when(loc.isNull(), F.lit(UNKNOWN)).otherwise(_text_or_unknown(loc, "$.city")).alias("city"),
        F.when(loc.isNull(), F.lit(UNKNOWN)).otherwise(_text_or_unknown(loc, "$.state")).alias("state"),
        F.when(loc.isNull(), F.lit(UNKNOWN)).otherwise(_text_or_unknown(loc, "$.postal_code")).alias("postal_code"),
        F.when(official != F.lit(""), official).alias("auth_official_name"),
        _get(r, "$.basic.authorized_official_title_or_position").alias("auth_official_title"),
        _get(r, "$.basic.authorized_official_telephone_number").alias("auth_official_phone"),
        _get(mail, "$.address_1").alias("mailing_address"),
        _get(mail, "$.city").alias("mailing_city"),
        _get(mail, "$.state").alias("mailing_state"),
        _get(mail, "$.postal_code").alias("mailing_zip"),
    )


def registry_quarantine(registry: DataFrame) -> DataFrame:
    """Registry rows that yield no record, with the cause."""
    return parse_registry(registry).where(F.col("_cause").isNotNull()).select("npi", F.col("_cause").alias("cause"))


def scope_providers(registry: DataFrame, scope_zips: DataFrame) -> DataFrame:
    """Distinct NPIs with any address (of any result) in the county's ZIP codes.

    ZIP+4 and nine-digit codes match on their first five characters. The
    per-document ZIP list is exploded and semi-joined to the ZIP table, so
    there is no cap on results per ZIP.
    """
    parsed = parse_registry(registry).where(F.col("_cause").isNull())
    zips = F.flatten(
        F.transform(
            "_results",
            lambda res: F.coalesce(
                F.transform(
                    F.try_variant_get(res, "$.addresses", "array<variant>"),
                    lambda a: F.substring(F.try_variant_get(a, "$.postal_code", "string"), 1, 5),
                ),
                F.array().cast("array<string>"),
            ),
        )
    )
    exploded = parsed.select("npi", F.explode(F.array_distinct(zips)).alias("_zip"))
    scope = scope_zips.select(F.col("zip").alias("_zip"))
    return exploded.join(scope, "_zip", "left_semi").select("npi").distinct()


def cohort_entities(cohort: DataFrame, registry: DataFrame) -> DataFrame:
    """Entity records for the distinct NPIs of a cohort that have a registry record."""
    ids = cohort.select("npi").distinct()
    flat = flatten_registry(registry.join(ids, "npi", "left_semi"))
    return flat.select(
        "npi", "name", F.col("taxonomy_desc").alias("specialty"), "city", "state", "postal_code", "org_type"
    )


REGISTRY_QUARANTINE_SQL = """
SELECT npi, cause FROM (
  SELECT npi,
         CASE WHEN payload IS NULL THEN 'null_payload'
              WHEN NOT json_valid(payload) THEN 'unparseable'
              WHEN json_type(payload, '$.results') IS DISTINCT FROM 'ARRAY'
                   OR json_array_length(payload, '$.results') = 0 THEN 'no_results' END AS cause
  FROM registry)
WHERE cause IS NOT NULL
"""
