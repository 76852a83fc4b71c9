"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
file or folder per table (``payments``, ``providers``, ``registry``, ...).
Jobs that persist results write them to a fresh folder under the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claim_signals import schemas
from claim_signals.operators import benchmarks as bench_ops
from claim_signals.operators import exclusions as exclusion_ops
from claim_signals.operators import explore, features, forest, history, investigate, levels, networks, prices, profiles, providers as provider_ops, registry, relations, screens
from claim_signals.params import DEFAULT_PARAMS, ScreeningParams
from claim_signals.plans import backtest, maintenance, screening, studies
from claim_signals.sources import files
from claim_signals.sources.spend import ingest_spend as ingest_spend_op
from claim_signals.sources.spend import canonical_spend, scoped_spend
from claim_signals.sources.store import replace_table
from claim_signals.sources.tables import TABLE_ROOT, current, is_published, new_run_dir, publish, read_table, stored

# Run time stamped on flags and provider updates by the jobs below, fixed so
# that repeated runs over the same tables give the same rows.
RUN_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


# Provider columns with the registry's attributes first, the screening state last.
STATE_COLUMNS = ["is_excluded", "risk_score", "last_updated"]
ENRICHED_COLUMNS = [c for c in schemas.PROVIDER_COLUMNS if c not in STATE_COLUMNS] + STATE_COLUMNS


class Inputs:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        if name == "payments":
            return read_table(self.spark, self.data_dir, name, schemas.RAW_PAYMENTS)
        return read_table(self.spark, self.data_dir, name)

    @property
    def providers(self) -> DataFrame:
        return provider_ops.conform_providers(self.table("providers"))

    @property
    def flags(self) -> DataFrame:
        return self.table("risk_flags")

    @property
    def spend(self) -> DataFrame:
        """In-scope spend: payments rows billed by a known provider."""
        return scoped_spend(self.table("payments"), self.table("providers"))

    @property
    def all_spend(self) -> DataFrame:
        """Canonical spend of every billing NPI, for operators that join the
        provider table themselves (their inner join already keeps only known
        providers, so a separate scope join would be redundant)."""
        return canonical_spend(self.table("payments"))

    def known(self, per_provider: DataFrame) -> DataFrame:
        """Rows whose ``npi`` is a known provider. Sums over ``all_spend`` are
        cut to scope this way, after they are formed, so that no spend row is shuffled."""
        return per_provider.join(self.table("providers").select("npi"), "npi", "left_semi")

    @property
    def exclusions(self) -> DataFrame:
        return files.ingest_exclusions(self.table("exclusion_list"))


# ------------------------------------------------------------ screening


def peer_benchmarks(spark, data_dir):
    """Price and volume benchmark of every peer group (taxonomy, month, code); replaces the stored benchmarks."""
    t = Inputs(spark, data_dir)
    return replace_table(bench_ops.peer_benchmarks(t.all_spend, t.providers), "benchmarks")


def code_benchmarks(spark, data_dir):
    """Claim-weighted paid per claim of every procedure code over county spend."""
    return bench_ops.code_benchmarks(Inputs(spark, data_dir).spend)


def price_outliers(spark, data_dir):
    """Flags for rows priced far above their peer mean."""
    t = Inputs(spark, data_dir)
    return screens.price_outliers(t.all_spend, t.providers)


def concentration_flags(spark, data_dir):
    """Flags for single rows that make up most of a large provider's lifetime paid."""
    t = Inputs(spark, data_dir)
    return screens.concentration_flags(t.all_spend, t.providers)


def new_entrants(spark, data_dir):
    """Flags for providers first billing after the cutoff with large lifetime paid."""
    t = Inputs(spark, data_dir)
    return screens.new_entrants(t.all_spend, t.providers)


def new_entrants_first_month(spark, data_dir):
    """New-entrant flags judged on the first billed month's paid only."""
    t = Inputs(spark, data_dir)
    return screens.new_entrants(t.all_spend, t.providers, basis="first_month")


def volume_outliers(spark, data_dir):
    """Flags for rows whose claims far exceed the peer claims per provider."""
    t = Inputs(spark, data_dir)
    return screens.volume_outliers(t.all_spend, t.providers)


def percentile_outliers(spark, data_dir):
    """Flags for rows in the top percent rank of paid within their peer group (exact)."""
    t = Inputs(spark, data_dir)
    return screens.percentile_outliers(t.all_spend, t.providers)


def percentile_outliers_approx(spark, data_dir):
    """Percentile flags with bounded rank error for very large peer groups."""
    t = Inputs(spark, data_dir)
    return screens.percentile_outliers_approx(t.all_spend, t.providers)


def claim_density(spark, data_dir):
    """Flags for rows with many claims per beneficiary and sizeable paid."""
    t = Inputs(spark, data_dir)
    return screens.claim_density(t.all_spend, t.providers)


def screen_all(spark, data_dir):
    """All six rule screens as one bag of flags stamped with the run time; replaces the stored flags."""
    t = Inputs(spark, data_dir)
    return replace_table(screens.screen_all(t.all_spend, t.providers, RUN_AS_OF), "flags")


def review_priorities(spark, data_dir):
    """Leaderboard of providers to review first, ranked on fresh rule flags."""
    t = Inputs(spark, data_dir)
    return screening.review_priorities(t.all_spend, t.providers, RUN_AS_OF)


# ----------------------------------------------------- features and model


def provider_monthly(spark, data_dir):
    """Monthly paid, claims and beneficiaries per provider."""
    t = Inputs(spark, data_dir)
    return t.known(features.provider_monthly(t.all_spend))


def provider_stats(spark, data_dir):
    """Spend volatility and claims per beneficiary per provider."""
    return features.provider_stats(provider_monthly(spark, data_dir))


def provider_features(spark, data_dir):
    """The seven model features per provider."""
    t = Inputs(spark, data_dir)
    return features.provider_features(t.all_spend, t.providers, bench_ops.peer_benchmarks(t.all_spend, t.providers))


def provider_totals(spark, data_dir):
    """Lifetime spend profile per provider."""
    t = Inputs(spark, data_dir)
    return t.known(features.provider_totals(t.all_spend))


def repeated_spend_grain(spark, data_dir):
    """Provider-code-month combinations found on more than one spend row."""
    t = Inputs(spark, data_dir)
    return t.known(features.repeated_spend_grain(t.all_spend))


def isolation_forest(spark, data_dir, params: ScreeningParams = DEFAULT_PARAMS):
    """Isolation-forest scores and outlier labels per provider."""
    return forest.isolation_forest(provider_features(spark, data_dir), features.FEATURE_COLUMNS, params)


def ml_flags(spark, data_dir):
    """One model flag per provider the forest labels an outlier."""
    return forest.ml_flags(isolation_forest(spark, data_dir))


def ml_screening(spark, data_dir):
    """Model flags; they replace the earlier ones in the stored flags, which begin as the folder's ``risk_flags``."""
    t = Inputs(spark, data_dir)
    earlier = current(spark, "flags") if is_published(spark, "flags") else t.flags
    model = screening.ml_screening(t.all_spend, t.providers, RUN_AS_OF)
    model = stored(model, "ml_screening")
    replace_table(screening.replace_model_flags(earlier, model), "flags")
    return model


# ------------------------------------------------------ exploratory study


def spend_overview(spark, data_dir):
    """County headline: total paid, billing providers, spend outlier count."""
    return explore.spend_overview(Inputs(spark, data_dir).spend)


def top_providers(spark, data_dir):
    """The providers with the largest lifetime paid and their share of all paid."""
    return explore.top_providers(Inputs(spark, data_dir).spend)


def spend_outliers(spark, data_dir):
    """Providers whose lifetime paid lies far above the mean provider."""
    return explore.spend_outliers(Inputs(spark, data_dir).spend)


def code_mix(spark, data_dir):
    """Per-code profile of the cohort against county code benchmarks."""
    t = Inputs(spark, data_dir)
    return explore.code_mix(t.spend, t.table("cohort"))


def signature_codes(spark, data_dir):
    """Codes that dominate a cohort provider's billing or are priced far above the county."""
    t = Inputs(spark, data_dir)
    return explore.signature_codes(explore.code_mix(t.spend, t.table("cohort")), t.providers)


def notable_findings(spark, data_dir):
    """The highest price ratio and highest spend share among signature codes."""
    t = Inputs(spark, data_dir)
    return explore.notable_findings(explore.signature_codes(explore.code_mix(t.spend, t.table("cohort")), t.providers))


def code_study(spark, data_dir):
    """Signature codes of the spend outliers; the two notable findings are written as a report."""
    t = Inputs(spark, data_dir)
    result = studies.code_study(t.spend, t.providers)
    studies.write_reports(new_run_dir(spark, "code_study"), findings=result.findings)
    return result.signatures


def spike_series(spark, data_dir):
    """Monthly spend of cohort providers against their trailing six-month mean."""
    t = Inputs(spark, data_dir)
    return explore.spike_series(t.spend, t.table("cohort"))


def peak_spikes(spark, data_dir):
    """Each cohort provider's largest monthly spike above twice the trailing mean."""
    t = Inputs(spark, data_dir)
    return explore.peak_spikes(explore.spike_series(t.spend, t.table("cohort")), t.providers)


def spike_study(spark, data_dir):
    """Peak spikes of the spend outliers, largest first."""
    t = Inputs(spark, data_dir)
    return studies.spike_study(t.spend, t.providers)


def outlier_study(spark, data_dir):
    """End-to-end review of the cohort, with report tables written alongside."""
    t = Inputs(spark, data_dir)
    return studies.outlier_study(
        t.spend, t.providers, t.table("registry"), t.table("cohort"), new_run_dir(spark, "outlier_study")
    )


def spending_study(spark, data_dir):
    """Top providers of the analyst's text extract; headline and rejects written as reports."""
    t = Inputs(spark, data_dir)
    result = studies.spending_study(t.table("payment_extract"))
    studies.write_reports(new_run_dir(spark, "spending_study"), headline=result.headline, rejects=result.rejects)
    return result.top


# ----------------------------------------------------- investigation


def summary(spark, data_dir):
    """Dashboard headline: total spend, provider rows and stored flag rows."""
    t = Inputs(spark, data_dir)
    return investigate.summary(t.spend, t.providers, t.flags)


def flagged_providers(spark, data_dir):
    """Leaderboard of providers with stored flags."""
    t = Inputs(spark, data_dir)
    return investigate.flagged_providers(t.providers, t.flags, t.spend)


def spend_trend(spark, data_dir):
    """Paid per observed month of each cohort provider."""
    t = Inputs(spark, data_dir)
    return investigate.spend_trend(t.spend, t.table("cohort"))


def provider_dossiers(spark, data_dir):
    """Full review record of each cohort provider."""
    t = Inputs(spark, data_dir)
    return investigate.provider_dossiers(t.providers, t.flags, t.spend, t.table("cohort"))


def research_leads(spark, data_dir):
    """Top flagged providers with official, mailing address and a search link."""
    t = Inputs(spark, data_dir)
    return investigate.research_leads(t.providers, t.flags, t.spend)


def exclusion_matches(spark, data_dir):
    """Providers on the exclusion list, with listing count and latest date."""
    t = Inputs(spark, data_dir)
    return investigate.exclusion_matches(t.providers, t.exclusions)


def check_integrity(spark, data_dir):
    """Key violations across providers, spend and flags."""
    t = Inputs(spark, data_dir)
    spend_ids = t.table("payments").select(F.col("billing_provider_npi_num").alias("npi"))
    return investigate.check_integrity(t.table("providers"), spend_ids, t.flags)


# ---------------------------------------------------------- registry


def scope_providers(spark, data_dir):
    """NPIs registered at a county ZIP code, also written as JSON Lines."""
    t = Inputs(spark, data_dir)
    ids = registry.scope_providers(t.table("registry"), t.table("scope_zips"))
    out = new_run_dir(spark, "scope_providers")
    ids.write.mode("overwrite").json(out)
    return spark.read.schema("npi string").json(out)


def flatten_registry(spark, data_dir):
    """One flat record per usable registry document; unusable rows are quarantined."""
    t = Inputs(spark, data_dir)
    reg = t.table("registry")
    registry.registry_quarantine(reg).write.mode("overwrite").parquet(
        f"{new_run_dir(spark, 'flatten_registry')}/quarantine"
    )
    return registry.flatten_registry(reg)


def registry_quarantine(spark, data_dir):
    """Registry rows that yield no record, with the cause."""
    return registry.registry_quarantine(Inputs(spark, data_dir).table("registry"))


def cohort_entities(spark, data_dir):
    """Entity records for the cohort from the registry."""
    t = Inputs(spark, data_dir)
    return registry.cohort_entities(t.table("cohort"), t.table("registry"))


def cohort_enrichment(spark, data_dir):
    """Cohort entity records written as the entity CSV and read back."""
    t = Inputs(spark, data_dir)
    return studies.cohort_enrichment(t.table("cohort"), t.table("registry"), new_run_dir(spark, "cohort_enrichment"))


# ------------------------------------------------- provider maintenance


def enrichment_queue(spark, data_dir):
    """Providers without an official, most-flagged first."""
    t = Inputs(spark, data_dir)
    return provider_ops.enrichment_queue(t.providers, t.flags)


def apply_enrichment(spark, data_dir):
    """Providers with registry attributes overwritten from fresh registry records."""
    t = Inputs(spark, data_dir)
    updated = provider_ops.apply_enrichment(t.providers, registry.flatten_registry(t.table("registry")), RUN_AS_OF)
    return updated.select(*ENRICHED_COLUMNS)


def enrich_providers_batch(spark, data_dir):
    """Registry enrichment of the queued providers, written as a new version of the stored providers."""
    t = Inputs(spark, data_dir)
    return maintenance.enrich_providers_batch(t.providers, t.flags, t.table("registry"), RUN_AS_OF).select(*ENRICHED_COLUMNS)


def upsert_providers(spark, data_dir):
    """Providers inserted or updated from the entity file by NPI."""
    t = Inputs(spark, data_dir)
    out = provider_ops.upsert_providers(t.providers, t.table("entity_extract"), RUN_AS_OF)
    return out.select(
        "npi", "name", "taxonomy_desc", "org_type", "city", "state", "postal_code",
        "is_excluded", "risk_score", "auth_official_name", "last_updated",
    )


def backfill_providers(spark, data_dir):
    """Providers plus stub rows for unknown billing NPIs."""
    t = Inputs(spark, data_dir)
    ids = t.table("payments").select(F.col("billing_provider_npi_num").alias("npi"))
    out = provider_ops.backfill_providers(t.providers, ids, RUN_AS_OF)
    return out.select("npi", "name", "taxonomy_desc", "is_excluded", "risk_score", "last_updated")


def mark_excluded(spark, data_dir):
    """Exclusion marker of every provider after matching the exclusion list."""
    t = Inputs(spark, data_dir)
    return provider_ops.mark_excluded(t.providers, t.exclusions).select("npi", "is_excluded")


def build_providers(spark, data_dir):
    """Provider dimension built from registry answers, written as a new version of the stored providers."""
    t = Inputs(spark, data_dir)
    return maintenance.build_providers(t.table("registry"), t.table("scope_zips"), t.table("payments"), t.providers, RUN_AS_OF)


def migrate_extracts(spark, data_dir):
    """Entity file and text extract moved into the provider and spend tables."""
    t = Inputs(spark, data_dir)
    return maintenance.migrate_extracts(t.table("entity_extract"), t.table("payment_extract"), t.providers, RUN_AS_OF)


# ----------------------------------------------------- loads and files


def ingest_spend(spark, data_dir):
    """County spend loaded from the national file; replaces the stored spend table, which has a folder per month."""
    t = Inputs(spark, data_dir)
    return replace_table(ingest_spend_op(t.table("payments"), t.table("providers"), t.table("scope_zips")), "spend")


def ingest_exclusions(spark, data_dir):
    """Exclusion list loaded by column position; replaces the stored exclusions."""
    return replace_table(Inputs(spark, data_dir).exclusions, "exclusions")


def refresh_exclusions(spark, data_dir):
    """Reloaded exclusion list and marked providers; reports the counts."""
    t = Inputs(spark, data_dir)
    return maintenance.refresh_exclusions(t.table("exclusion_list"), t.providers)


def clean_paid(spark, data_dir):
    """Extract rows whose paid amount is a number; the others are stored as rejects."""
    kept, rejects = files.clean_paid(Inputs(spark, data_dir).table("payment_extract"))
    publish(rejects, "payment_rejects")
    return kept


def load_spend_extract(spark, data_dir):
    """Cleaned extract as canonical spend; replaces the stored spend table."""
    kept, _ = files.clean_paid(Inputs(spark, data_dir).table("payment_extract"))
    return replace_table(files.load_spend_extract(kept), "spend")


def entity_file_roundtrip(spark, data_dir):
    """Entity rows written to the entity CSV and read back."""
    t = Inputs(spark, data_dir)
    entities = t.table("entity_extract").select(
        "npi", "name", F.col("specialty").alias("taxonomy_desc"), "city", "state",
        F.col("postalcode").alias("postal_code"), F.col("orgtype").alias("org_type"),
    )
    out = new_run_dir(spark, "entity_file")
    files.write_entities(entities, out)
    return files.read_entities(spark, out)


def run_screening(spark, data_dir):
    """Full refresh from raw tables to flags; returns the written flags."""
    t = Inputs(spark, data_dir)
    return maintenance.run_screening(
        t.table("payments"), t.table("providers"), t.table("scope_zips"), t.table("exclusion_list"),
        RUN_AS_OF,
    ).flags


def flag_digest(spark, data_dir):
    """Stored flags per provider and flag type across runs."""
    return investigate.flag_digest(Inputs(spark, data_dir).flags)


def peer_group_sizes(spark, data_dir):
    """Peer group sizes and whether the price and volume screens can fire there."""
    t = Inputs(spark, data_dir)
    return bench_ops.peer_group_sizes(t.all_spend, t.providers)


def exclusion_reinstatements(spark, data_dir):
    """Exclusion marks whose listing carries a reinstatement or waiver date."""
    t = Inputs(spark, data_dir)
    return investigate.exclusion_reinstatements(t.providers, t.exclusions)


# --------------------------------------------- national and follow-up reviews


def national_screening(spark, data_dir):
    """Every biller in the national file enriched, marked and screened; replaces the stored tables."""
    t = Inputs(spark, data_dir)
    return maintenance.national_screening(t.table("payments"), t.providers, t.table("registry"), t.table("exclusion_list"), RUN_AS_OF)


def servicing_study(spark, data_dir):
    """Who performs the billed work; the spend that names nobody is stored as ``unattributed_spend``."""
    t = Inputs(spark, data_dir)
    publish(relations.unattributed_spend(t.spend), "unattributed_spend")
    return relations.servicing_study(t.spend, t.table("servicing_registry"), t.table("registry"))


def paid_while_excluded(spark, data_dir):
    """Money paid to excluded providers; listings without a valid date are stored as ``undated_listings``."""
    t = Inputs(spark, data_dir)
    publish(exclusion_ops.undated_listings(t.exclusions), "undated_listings")
    return exclusion_ops.paid_while_excluded(t.spend, t.providers, t.exclusions)


def flag_changes(spark, data_dir):
    """Rule flags of earlier runs against those of a fresh one, which then replaces them.

    Earlier runs are those in the folder's ``risk_flags``. Where the session names a lasting
    folder for stored tables, the flags stored there are newer and take their place.
    """
    t = Inputs(spark, data_dir)
    earlier = current(spark, "flags") if spark.conf.get(TABLE_ROOT, None) and is_published(spark, "flags") else t.flags
    fresh = stored(screens.screen_all(t.all_spend, t.providers, RUN_AS_OF), "fresh_flags")
    changes = stored(screening.flag_changes(earlier, fresh), "flag_changes")
    replace_table(fresh, "flags")
    return changes


def ownership_groups(spark, data_dir):
    """Organisations that share a name, an official or an address, with each group's spending."""
    t = Inputs(spark, data_dir)
    return relations.ownership_groups(t.providers, t.all_spend)


def exclusion_name_candidates(spark, data_dir):
    """Providers that an exclusion entry without an NPI may mean, by name and state."""
    t = Inputs(spark, data_dir)
    return exclusion_ops.exclusion_name_candidates(t.providers, t.exclusions)


def provider_risk_history(spark, data_dir):
    """Flags, rank and lifetime paid of each provider over successive screening runs."""
    t = Inputs(spark, data_dir)
    return history.provider_risk_history(t.flags, t.all_spend, t.providers)


def benchmark_sketches(spark, data_dir):
    """Yearly price levels and provider counts per specialty and code, read from stored monthly sketches."""
    t = Inputs(spark, data_dir)
    return bench_ops.yearly_benchmarks(publish(bench_ops.benchmark_sketches(t.all_spend, t.providers), "benchmark_sketches"))


def billing_rings(spark, data_dir):
    """Core level, partners and money kept in the core of every provider in the billing network."""
    return networks.billing_rings(Inputs(spark, data_dir).spend)


def misspelt_exclusions(spark, data_dir):
    """Providers whose name is one or two edits from that of an exclusion entry without an NPI."""
    t = Inputs(spark, data_dir)
    return exclusion_ops.misspelt_exclusions(t.providers, t.exclusions)


def small_group_prices(spark, data_dir):
    """Rows priced far above their peers, small peer groups compared with the wider specialty or code."""
    t = Inputs(spark, data_dir)
    return prices.small_group_prices(t.all_spend, t.providers)


def excess_payments(spark, data_dir):
    """What each provider was paid beyond its peers' prices, with the code that contributes most."""
    t = Inputs(spark, data_dir)
    return prices.excess_payments(t.all_spend, t.providers)


def specialty_mismatch(spark, data_dir):
    """How like their own and the nearest other specialty providers bill."""
    t = Inputs(spark, data_dir)
    return profiles.specialty_mismatch(t.all_spend, t.providers)


def code_bundles(spark, data_dir):
    """Codes billed together by providers whose specialty hardly does."""
    t = Inputs(spark, data_dir)
    return profiles.code_bundles(t.all_spend, t.providers)


def spend_change_points(spark, data_dir):
    """The levels that each provider's monthly spending moved through."""
    return levels.spend_change_points(Inputs(spark, data_dir).spend)


def screening_backtest(spark, data_dir):
    """Whether providers flagged on past spend were excluded later more often than others."""
    t = Inputs(spark, data_dir)
    return backtest.screening_backtest(t.all_spend, t.providers, t.exclusions)
