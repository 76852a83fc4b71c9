"""Table-writing jobs: provider maintenance and the full screening refresh.

Each replaces stored tables by complete new versions and reads them back,
which also cuts the lineage between steps: a lost executor only
recomputes the step it was in.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claim_signals import schemas
from claim_signals.functions.exprs import money_sum
from claim_signals.operators import benchmarks as bench_ops
from claim_signals.operators import registry
from claim_signals.operators import providers as provider_ops
from claim_signals.operators.explore import one_row
from claim_signals.operators.screens import screen_all
from claim_signals.params import DEFAULT_PARAMS, ScreeningParams
from claim_signals.plans.screening import ml_screening
from claim_signals.sources import files
from claim_signals.sources.spend import canonical_spend, ingest_spend
from claim_signals.sources.store import replace_table
from claim_signals.sources.tables import new_run_dir, publish, stored


def refresh_exclusions(exclusion_list: DataFrame, providers: DataFrame) -> DataFrame:
    """Reload the exclusion list, mark listed providers and report the counts.

    The exclusions table is replaced, never appended to, so a re-run adds no
    duplicates.
    """
    exclusions = replace_table(files.ingest_exclusions(exclusion_list), "exclusions")
    marked = replace_table(provider_ops.mark_excluded(providers, exclusions), "providers")
    return one_row(
        exclusions.agg(F.count(F.lit(1)).alias("listed_rows")),
        marked.agg(F.count_if(F.col("is_excluded")).alias("excluded_providers")),
    )


def enrich_providers_batch(providers: DataFrame, flags: DataFrame, registry_docs: DataFrame, as_of: dt.datetime,
                           params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Fill registry details for the queued providers; writes a new provider snapshot."""
    queue = provider_ops.enrichment_queue(providers, flags, params)
    details = registry.flatten_registry(registry_docs.join(queue.select("npi"), "npi", "left_semi"))
    updated = provider_ops.apply_enrichment(providers, details, as_of)
    return replace_table(updated, "providers")


def build_providers(registry_docs: DataFrame, scope_zips: DataFrame, payments: DataFrame, providers: DataFrame,
                    as_of: dt.datetime) -> DataFrame:
    """Build the provider dimension from registry answers.

    County NPIs are found in the registry (written as JSON Lines), these and
    all unknown billers in the spend file get stub rows, and every
    provider with a registry record gets its name, taxonomy, addresses and
    official filled in.
    """
    scope = registry.scope_providers(registry_docs, scope_zips)
    listed = new_run_dir(payments.sparkSession, "scope_npis")
    scope.write.json(listed)
    scope = payments.sparkSession.read.schema("npi string").json(listed)
    billers = payments.select(F.col("billing_provider_npi_num").alias("npi"))
    base = provider_ops.backfill_providers(providers, scope.unionByName(billers), as_of)
    details = registry.flatten_registry(registry_docs)
    return replace_table(provider_ops.apply_enrichment(base, details, as_of), "providers")


def migrate_extracts(entity_extract: DataFrame, payment_extract: DataFrame, providers: DataFrame,
                     as_of: dt.datetime) -> DataFrame:
    """Move an entity file and a text spend extract into the canonical tables.

    Providers are upserted from the entity file by NPI; the extract is
    cleaned, normalised and written as the spend table; billing NPIs it names
    that are still unknown get stub provider rows. Returns the providers.
    """
    upserted = provider_ops.upsert_providers(providers, entity_extract, as_of)
    kept, rejects = files.clean_paid(payment_extract)
    publish(rejects, "payment_rejects")
    spend = replace_table(files.load_spend_extract(kept), "spend")
    billers = spend.select(F.col("billing_npi").alias("npi"))
    return replace_table(provider_ops.backfill_providers(upserted, billers, as_of), "providers")


class ScreeningRun(NamedTuple):
    spend: DataFrame
    exclusions: DataFrame
    providers: DataFrame
    benchmarks: DataFrame
    flags: DataFrame


def run_screening(payments: DataFrame, providers: DataFrame, scope_zips: DataFrame, exclusion_list: DataFrame,
                  as_of: dt.datetime, params: ScreeningParams = DEFAULT_PARAMS) -> ScreeningRun:
    """Full refresh from the raw tables to flags.

    Loads county spend and the exclusion list, marks excluded providers,
    computes peer benchmarks, runs the six rule screens and the model, and
    writes all five tables. Rule flags replace every earlier flag; model
    flags are added after them.
    """
    spend = replace_table(ingest_spend(payments, providers, scope_zips), "spend")
    exclusions = replace_table(files.ingest_exclusions(exclusion_list), "exclusions")
    marked = replace_table(provider_ops.mark_excluded(providers, exclusions), "providers")
    bench = replace_table(bench_ops.peer_benchmarks(spend, marked), "benchmarks")
    rule_flags = screen_all(spend, marked, as_of, bench, params)
    model_flags = ml_screening(spend, marked, as_of, bench, params)
    flags = replace_table(rule_flags.unionByName(model_flags.select(*schemas.FLAG_COLUMNS)), "flags")
    return ScreeningRun(spend, exclusions, marked, bench, flags)


def national_screening(payments: DataFrame, providers: DataFrame, registry_docs: DataFrame, exclusion_list: DataFrame,
                       as_of: dt.datetime, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Screen every biller of the national spend file, known to the county or not.

    Unknown billers get stub rows, which the registry then fills in like all
    others. Replaces the published tables ``providers``, ``spend``,
    ``exclusions``, ``benchmarks`` and ``flags``; ``unresolved_billers`` lists
    the billers that remain stubs. Returns each provider with its lifetime
    paid and number of flags.
    """
    spend = replace_table(canonical_spend(payments), "spend")
    exclusions = replace_table(files.ingest_exclusions(exclusion_list), "exclusions")
    details = stored(registry.flatten_registry(registry_docs), "registry_details")
    known = provider_ops.backfill_providers(providers, spend.select(F.col("billing_npi").alias("npi")), as_of)
    current = replace_table(provider_ops.mark_excluded(provider_ops.apply_enrichment(known, details, as_of), exclusions), "providers")
    stubs = current.select("npi").join(providers, "npi", "left_anti").join(details, "npi", "left_anti")
    publish(stubs, "unresolved_billers")
    bench = replace_table(bench_ops.peer_benchmarks(spend, current), "benchmarks")
    flags = replace_table(screen_all(spend, current, as_of, bench, params), "flags")
    paid = spend.groupBy(F.col("billing_npi").alias("npi")).agg(money_sum("total_paid").alias("total_paid"))
    raised = flags.groupBy("npi").agg(F.count("*").alias("flag_count"))
    return current.select("npi", "name", "taxonomy_desc", "is_excluded").join(paid, "npi", "left").join(raised, "npi", "left").fillna(
        0, ["total_paid", "flag_count"])


REFRESH_EXCLUSIONS_SQL = """
SELECT (SELECT COUNT(*) FROM exclusion_list) AS listed_rows,
       (SELECT COUNT(*) FROM providers
        WHERE is_excluded OR npi IN (SELECT npi FROM exclusion_list WHERE npi IS NOT NULL AND npi <> '0'))
         AS excluded_providers
"""
