"""Whole studies: the spending, procedure-code, spike and outlier studies and
the cohort enrichment, each one lineage over the canonical tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claim_signals.operators import explore, registry
from claim_signals.params import DEFAULT_PARAMS, ScreeningParams
from claim_signals.sources import files
from claim_signals.sources.tables import stored


def write_reports(out_dir: str, **tables: DataFrame) -> None:
    """Write report tables as CSV with headers, one folder per table."""
    for name, df in tables.items():
        df.write.mode("overwrite").option("header", True).csv(f"{out_dir}/{name}")


class CodeStudy(NamedTuple):
    signatures: DataFrame
    findings: DataFrame


def outlier_cohort(spend: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """The NPIs of the spend outliers, as a cohort."""
    return explore.spend_outliers(spend, params).select("npi")


def code_study(spend: DataFrame, providers: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> CodeStudy:
    """Signature codes of the spend outliers, largest paid first, and the two notable findings."""
    mix = explore.code_mix(spend, outlier_cohort(spend, params))
    sig = stored(explore.signature_codes(mix, providers, params), "signature_codes")
    ordered = sig.orderBy(F.col("total_paid").desc(), F.col("npi").asc(), F.col("hcpcs_code").asc())
    return CodeStudy(ordered, explore.notable_findings(sig))


def spike_study(spend: DataFrame, providers: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Peak monthly spikes of the spend outliers, largest factor first."""
    series = explore.spike_series(spend, outlier_cohort(spend, params), params)
    peaks = explore.peak_spikes(series, providers, params)
    return peaks.orderBy(F.col("spike_factor").desc(), F.col("npi").asc())


class SpendingStudy(NamedTuple):
    top: DataFrame
    headline: DataFrame
    rejects: DataFrame


def spending_study(extract: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> SpendingStudy:
    """Totals over the analyst's text extract after lenient cleaning.

    ``top`` ranks the largest providers; ``headline`` gives the grand total,
    the number of billing providers, the number of 3-sigma outliers and the
    number of rows dropped by cleaning; ``rejects`` lists those rows.
    """
    kept, rejects = files.clean_paid(extract)
    spend = kept.select(F.col("billing_provider_npi_num").alias("billing_npi"), "total_paid")
    top = explore.top_providers(spend, params)
    overview = explore.spend_overview(spend, params)
    dropped = rejects.agg(F.count(F.lit(1)).alias("dropped_rows"))
    headline = explore.one_row(overview, dropped)
    return SpendingStudy(top, headline, rejects)


def cohort_enrichment(cohort: DataFrame, registry_docs: DataFrame, out_dir: str) -> DataFrame:
    """Look up a cohort in the registry and write the entity CSV; returns the file read back."""
    entities = registry.cohort_entities(cohort, registry_docs).select(
        "npi", "name", F.col("specialty").alias("taxonomy_desc"), "city", "state", "postal_code", "org_type"
    )
    files.write_entities(entities, out_dir)
    back = files.read_entities(entities.sparkSession, out_dir)
    return back.select(
        "npi", "name", F.col("taxonomy_desc").alias("specialty"), "city", "state", "postal_code", "org_type"
    )


def outlier_study(spend: DataFrame, providers: DataFrame, registry_docs: DataFrame, cohort: DataFrame,
                  out_dir: str, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """End-to-end review of a cohort: registry details, signature codes and spikes.

    Writes the three report tables (``entities``, ``signature_codes``,
    ``peak_spikes``) under ``out_dir`` and returns one summary row per
    distinct cohort NPI.
    """
    entities = stored(registry.cohort_entities(cohort, registry_docs), "cohort_entities")
    sig = stored(explore.signature_codes(explore.code_mix(spend, cohort), providers, params), "signature_codes")
    peaks = stored(explore.peak_spikes(explore.spike_series(spend, cohort, params), providers, params), "peak_spikes")
    write_reports(out_dir, entities=entities, signature_codes=sig, peak_spikes=peaks)

    w = Window.partitionBy("npi").orderBy(F.col("total_paid").desc(), F.col("hcpcs_code").asc())
    top_sig = (
        sig.withColumn("_rn", F.row_number().over(w))
        .withColumn("signature_codes", F.count(F.lit(1)).over(Window.partitionBy("npi")))
        .where(F.col("_rn") == 1)
        .select("npi", "signature_codes", F.col("hcpcs_code").alias("top_signature_code"),
                F.col("spend_share").alias("top_signature_share"))
    )
    paid = explore.provider_paid(explore.in_cohort(spend, cohort))
    return (
        cohort.select("npi").distinct()
        .join(entities.select("npi", "name", "specialty", "city", "org_type"), "npi", "left")
        .join(paid, "npi", "left")
        .join(top_sig, "npi", "left")
        .join(peaks.select("npi", "spike_month", "spike_factor"), "npi", "left")
        .withColumn("signature_codes", F.coalesce(F.col("signature_codes"), F.lit(0).cast("long")))
    )


SPENDING_STUDY_SQL = r"""
WITH kept AS (
  SELECT billing_provider_npi_num AS npi, CAST(trim(total_paid) AS DOUBLE) AS total_paid FROM payment_extract
  WHERE regexp_full_match(trim(total_paid), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')),
totals AS (SELECT npi, CAST(SUM(CAST(round(total_paid * 100) AS BIGINT)) AS DOUBLE) / 100.0 AS total_paid
           FROM kept GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_paid DESC, npi) AS INTEGER) AS rank, npi, total_paid,
       100.0 * total_paid / NULLIF((SELECT CAST(SUM(CAST(round(total_paid * 100) AS BIGINT)) AS DOUBLE) / 100.0
                                    FROM kept), 0) AS pct_of_total
FROM totals ORDER BY total_paid DESC, npi LIMIT 10
"""
