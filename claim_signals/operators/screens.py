"""The six rule screens and their union.

Each screen returns ``(npi, flag_type, flag_score, reason)``. All but the
new-entrant screen emit one flag per qualifying spend row, without
de-duplication. Flags are leads for human review, not findings, and the
reasons say what was observed in neutral words.

Every screen is a declarative plan: aggregates feed equi-joins, so Spark
can combine partial aggregates before shuffling and AQE can split a hot
join key. No screen ranks a whole peer group inside one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claim_signals import schemas
from claim_signals.functions.exprs import cents, fmt, money_sum, month_text, price, run_time, safe_div
from claim_signals.functions.sqltext import sql_fmt, sql_money_sum
from claim_signals.operators.benchmarks import PEER_KEYS, benchmarks_of, peer_benchmarks, with_provider
from claim_signals.params import DEFAULT_PARAMS, ScreeningParams
from claim_signals.sources.spend import SCOPED_SPEND_SQL
from claim_signals.sources.tables import stored

PRICE = "PRICE_Z_SCORE_OUTLIER"
CONCENTRATION = "EXTREME_CONCENTRATION"
NEW_ENTRANT = "SUDDEN_UTILIZATION"
VOLUME = "VOLUME_OUTLIER"
PERCENTILE = "PERCENTILE_OUTLIER"
DENSITY = "CLAIM_MILL_RATIO"
RULE_FLAGS = (PRICE, CONCENTRATION, NEW_ENTRANT, VOLUME, PERCENTILE, DENSITY)


def _flags(df: DataFrame, flag_type: str, score: Column, reason: Column) -> DataFrame:
    return df.select(
        F.col("billing_npi").alias("npi"),
        F.lit(flag_type).alias("flag_type"),
        score.cast("double").alias("flag_score"),
        reason.alias("reason"),
    )


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


# ---------------------------------------------------------------- price


def _price_outliers(rows: DataFrame, benchmarks: DataFrame, p: ScreeningParams) -> DataFrame:
    j = rows.where(F.col("taxonomy_desc").isNotNull()).join(benchmarks, PEER_KEYS, "inner")
    row_price = price()
    mean, sd = F.col("avg_price_per_claim"), F.col("stddev_price_per_claim")
    z = F.try_divide(row_price - mean, sd)
    hit = j.where(
        (row_price - mean > F.lit(p.price_z) * sd)
        & (F.col("total_paid") > F.lit(p.price_paid_floor))
        & (F.col("peer_count") >= F.lit(p.price_min_peers))
    )
    reason = F.concat(
        F.lit("Paid per claim of $"), fmt(row_price, 2),
        F.lit(" for code "), F.col("hcpcs_code"),
        F.lit(" is "), fmt(z, 1),
        F.lit(" standard deviations above the peer mean of $"), fmt(mean, 2),
    )
    return _flags(hit, PRICE, z, reason)


def price_outliers(spend: DataFrame, providers: DataFrame, benchmarks: DataFrame | None = None,
                   params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows priced more than ``price_z`` peer deviations above the peer mean.

    The row under test is part of its own benchmark, so a group needs at
    least 27 rows before a z above 5 is possible.
    """
    bench = benchmarks if benchmarks is not None else peer_benchmarks(spend, providers)
    return _price_outliers(with_provider(spend, providers), bench, params)


# -------------------------------------------------------- concentration


def _provider_rollup(rows: DataFrame) -> DataFrame:
    """Lifetime paid and first billed month per provider, shared by the
    concentration and new-entrant screens (one aggregation for both)."""
    return rows.groupBy("billing_npi").agg(
        money_sum("total_paid").alias("_provider_total"), F.min("period").alias("_first")
    )


def _concentration(rows: DataFrame, p: ScreeningParams, rollup: DataFrame | None = None) -> DataFrame:
    rollup = rollup if rollup is not None else _provider_rollup(rows)
    totals = rollup.select("billing_npi", "_provider_total").where(
        F.col("_provider_total") > F.lit(p.concentration_min_total)
    )
    # A qualifying row pays more than share x floor; filtering on a lower
    # bound first keeps the join to a handful of rows.
    big = rows.where(F.col("total_paid") > F.lit(0.9 * p.concentration_share * p.concentration_min_total))
    j = big.join(totals, "billing_npi", "inner")
    share = safe_div(F.col("total_paid"), F.col("_provider_total"))
    hit = j.where(
        (share > F.lit(p.concentration_share))
        & F.col("taxonomy_desc").isNotNull()
        & ~F.col("taxonomy_desc").isin(list(p.concentration_exempt_taxonomies))
        & F.col("name").isNotNull()
        & ~F.col("name").contains(p.concentration_exempt_name_part)
    )
    reason = F.concat(
        F.lit("Code "), F.col("hcpcs_code"),
        F.lit(" makes up "), fmt(share * F.lit(100.0), 1),
        F.lit("% of lifetime paid ($"), fmt(F.col("total_paid") / F.lit(1000.0), 1),
        F.lit("k of $"), fmt(F.col("_provider_total") / F.lit(1000.0), 1),
        F.lit("k)"),
    )
    return _flags(hit, CONCENTRATION, share, reason)


def concentration_flags(spend: DataFrame, providers: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Single rows that make up most of a large provider's lifetime paid.

    Lifetime paid is summed before any join; only the few rows large enough to
    qualify meet the provider table.
    """
    return _concentration(with_provider(spend, providers, ["taxonomy_desc", "name"]), params, _provider_rollup(spend))


# ---------------------------------------------------------- new entrants


def _new_entrants(rows: DataFrame, p: ScreeningParams, basis: str, rollup: DataFrame | None = None) -> DataFrame:
    after = F.lit(p.new_entrant_after).cast("date")
    limit_k = fmt(F.lit(p.new_entrant_spend / 1000.0), 0)
    if basis == "total":
        rollup = rollup if rollup is not None else _provider_rollup(rows)
        agg = rollup.select("billing_npi", "_first", F.col("_provider_total").alias("_amount"))
        lead = F.lit("Total paid of $")
        tail = F.lit("k since first billing in ")
    elif basis == "first_month":
        monthly = rows.groupBy("billing_npi", "period").agg(F.sum(cents("total_paid")).alias("_cents"))
        agg = monthly.groupBy("billing_npi").agg(
            F.min("period").alias("_first"),
            (F.min_by("_cents", "period").cast("double") / F.lit(100.0)).alias("_amount"),
        )
        lead = F.lit("Paid of $")
        tail = F.lit("k in the first billed month ")
    else:
        raise ValueError(f"unknown basis {basis!r}")
    hit = agg.where((F.col("_first") > after) & (F.col("_amount") > F.lit(p.new_entrant_spend)))
    reason = F.concat(
        lead, fmt(F.col("_amount") / F.lit(1000.0), 0), tail, month_text("_first"),
        F.lit(" exceeds the new-entrant limit of $"), limit_k, F.lit("k"),
    )
    return _flags(hit, NEW_ENTRANT, F.lit(1.0), reason)


def new_entrants(spend: DataFrame, providers: DataFrame, params: ScreeningParams = DEFAULT_PARAMS,
                 basis: str = "total") -> DataFrame:
    """Providers first billing after the cutoff with large paid.

    With ``basis='total'`` the amount is the provider's lifetime paid (all
    months); with ``basis='first_month'`` only its first billed month counts.
    """
    return _new_entrants(with_provider(spend, providers, []), params, basis)


# --------------------------------------------------------------- volume


def _volume(rows: DataFrame, benchmarks: DataFrame, p: ScreeningParams) -> DataFrame:
    j = rows.where(F.col("taxonomy_desc").isNotNull()).join(benchmarks, PEER_KEYS, "inner")
    m = safe_div(F.col("total_peer_claims"), F.col("peer_count"))
    claims = F.col("total_claims")
    hit = j.where(
        (claims > F.lit(p.volume_multiple) * m)
        & (claims > F.lit(p.volume_min_claims))
        & (F.col("peer_count") >= F.lit(p.volume_min_peers))
    )
    multiple = safe_div(claims, m)
    reason = F.concat(
        claims.cast("string"), F.lit(" claims for code "), F.col("hcpcs_code"),
        F.lit(" are "), fmt(multiple, 1), F.lit(" times the peer mean of "), fmt(m, 1),
        F.lit(" claims per provider"),
    )
    return _flags(hit, VOLUME, multiple, reason)


def volume_outliers(spend: DataFrame, providers: DataFrame, benchmarks: DataFrame | None = None,
                    params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows whose claims exceed ``volume_multiple`` times the peer claims per provider."""
    bench = benchmarks if benchmarks is not None else peer_benchmarks(spend, providers)
    return _volume(with_provider(spend, providers), bench, params)


# ----------------------------------------------------------- percentile


def _exact_rank(candidates: DataFrame) -> Column:
    """Exact percent rank of candidate rows that carry their group sizes.

    The percent rank of paid ``x`` in a group of ``n`` rows (``nn`` non-null,
    nulls ordered last) is ``(nn - ge(x)) / (n - 1)``, where ``ge(x)`` counts
    rows paying at least ``x``. Every such row also pays above the floor, so
    ``ge`` is counted over the candidates alone: only rows above the floor are
    sorted, never the whole group.
    """
    w = (
        Window.partitionBy(*PEER_KEYS)
        .orderBy(F.col("total_paid").desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ge = F.count(F.lit(1)).over(w)
    return F.when(
        F.col("_n") > 1, (F.col("_nn") - ge).cast("double") / (F.col("_n") - 1).cast("double")
    ).otherwise(F.lit(0.0))


def _percentile_reason(rank: Column) -> Column:
    return F.concat(
        F.lit("Paid is in the top "), fmt((F.lit(1.0) - rank) * F.lit(100.0), 2),
        F.lit("% of "), F.col("taxonomy_desc"), F.lit(" peers for code "), F.col("hcpcs_code"),
    )


def _percentile_hits(ranked: DataFrame, p: ScreeningParams) -> DataFrame:
    hit = ranked.where(F.col("_rank") >= F.lit(p.percentile_rank))
    return _flags(hit, PERCENTILE, F.col("_rank"), _percentile_reason(F.col("_rank")))


def _split_rank(hot: DataFrame, p: ScreeningParams) -> Column:
    """Exact percent rank without sorting any group in one task.

    The candidates of each group are cut into value buckets of equal width
    on a log scale between the group's smallest and largest candidate (money
    amounts spread over orders of magnitude). A row's ``ge`` is the count of
    rows paying at least as much in its own bucket (a window over one bucket)
    plus the sizes of all higher buckets (a small aggregate), so the result
    stays exact. Bucket edges come from min and max, which do not depend on
    the order partial results are merged in, so a recomputed task after an
    executor loss assigns every row to the same bucket.
    """
    buckets = p.percentile_split_buckets
    paid = F.col("total_paid")
    scale = F.when(F.col("_lo") > 0, F.ln(paid)).otherwise(paid)
    lo = F.when(F.col("_lo") > 0, F.ln(F.col("_lo"))).otherwise(F.col("_lo"))
    hi = F.when(F.col("_lo") > 0, F.ln(F.col("_hi"))).otherwise(F.col("_hi"))
    position = F.try_divide(scale - lo, hi - lo)
    bucket = F.least(F.lit(buckets - 1), F.floor(F.coalesce(position, F.lit(0.0)) * F.lit(float(buckets))).cast("int"))
    bounds = hot.groupBy(*PEER_KEYS).agg(F.min("total_paid").alias("_lo"), F.max("total_paid").alias("_hi"))
    bucketed = _join_on_keys(hot, bounds, PEER_KEYS).withColumn("_bucket", bucket)
    # equal amounts collapse to one counted value first (partial aggregation),
    # so ties never pile up in one window partition
    values = bucketed.groupBy(*PEER_KEYS, "_bucket", "_n", "_nn", "total_paid").agg(
        F.count(F.lit(1)).alias("_cnt")
    )
    sizes = values.groupBy(*PEER_KEYS, "_bucket").agg(F.sum("_cnt").alias("_bucket_n"))
    above = Window.partitionBy(*PEER_KEYS).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_bucket_n").over(above), F.lit(0)))
    local = (
        Window.partitionBy(*PEER_KEYS, "_bucket")
        .orderBy(F.col("total_paid").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked_values = _join_on_keys(
        values.withColumn("_ge_local", F.sum("_cnt").over(local)),
        offsets.select(*PEER_KEYS, "_bucket", "_offset"),
        PEER_KEYS + ["_bucket"],
    ).select(*PEER_KEYS, "total_paid", (F.col("_ge_local") + F.col("_offset")).alias("_ge"))
    ranked = _join_on_keys(bucketed, ranked_values, PEER_KEYS + ["total_paid"])
    ge = F.col("_ge")
    rank = F.when(
        F.col("_n") > 1, (F.col("_nn") - ge).cast("double") / (F.col("_n") - 1).cast("double")
    ).otherwise(F.lit(0.0))
    return ranked.withColumn("_rank", rank)


def _percentile(rows: DataFrame, p: ScreeningParams) -> DataFrame:
    above_floor = F.col("total_paid") > F.lit(p.percentile_paid_floor)
    sizes = rows.groupBy(*PEER_KEYS).agg(
        F.count(F.lit(1)).alias("_n"), F.count("total_paid").alias("_nn")
    )
    sized = _join_on_keys(rows.where(above_floor), sizes, PEER_KEYS)
    return _percentile_hits(_split_rank(sized, p), p)


def percentile_outliers(spend: DataFrame, providers: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows at or above the ``percentile_rank`` percent rank of paid in their peer group.

    Ranks are exact: ascending by paid with nulls last, ties share the lowest
    rank and a lone row ranks 0. A null taxonomy forms its own group. The
    paid floor applies after ranking. Only rows above the floor are sorted,
    in value buckets, so no group is ever sorted whole in one task.
    """
    return _percentile(with_provider(spend, providers), params)


# Grid of quantiles kept per group by the approximate screen.
APPROX_GRID_START = 0.985
APPROX_GRID_STEP = 0.0002
APPROX_ACCURACY = 100_000
APPROX_EXACT_MAX_ROWS = 1000


def percentile_outliers_approx(spend: DataFrame, providers: DataFrame, params: ScreeningParams = DEFAULT_PARAMS,
                               exact_max_rows: int = APPROX_EXACT_MAX_ROWS) -> DataFrame:
    """Percentile screen with bounded memory for very large or skewed groups.

    One aggregation pass keeps, per group, its size and a mergeable quantile
    sketch (combined on every executor before the shuffle, so a hot group
    never lands whole in one task). Groups of at most ``exact_max_rows`` rows
    are then ranked exactly; in larger groups a candidate's rank is read from
    a grid of quantiles from 0.985 to 1 in steps of 0.0002 at relative
    accuracy 1e-5, so its error stays below 0.0003.
    """
    p = params
    rows = with_provider(spend, providers)
    n_grid = int(round((1.0 - APPROX_GRID_START) / APPROX_GRID_STEP)) + 1
    grid = [min(1.0, APPROX_GRID_START + i * APPROX_GRID_STEP) for i in range(n_grid)]
    stats = rows.groupBy(*PEER_KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("total_paid").alias("_nn"),
        F.percentile_approx("total_paid", grid, APPROX_ACCURACY).alias("_q"),
    )
    candidates = rows.where(F.col("total_paid") > F.lit(p.percentile_paid_floor))
    sized = _join_on_keys(candidates, stats, PEER_KEYS)

    small = sized.where(F.col("_n") <= exact_max_rows)
    exact = _percentile_hits(small.withColumn("_rank", _exact_rank(small)), p)

    below = F.size(F.filter(F.col("_q"), lambda q: q < F.col("total_paid")))
    level = F.lit(APPROX_GRID_START) + (below - 1).cast("double") * F.lit(APPROX_GRID_STEP)
    # least() skips nulls, so rows under the grid keep a null rank explicitly
    rank = F.when(
        below > 0, F.least(F.lit(1.0), level * F.col("_nn").cast("double") / (F.col("_n") - 1).cast("double"))
    )
    large = sized.where(F.col("_n") > exact_max_rows).withColumn("_rank", rank)
    return exact.unionByName(_percentile_hits(large, p))


# -------------------------------------------------------- claim density


def _density(rows: DataFrame, p: ScreeningParams) -> DataFrame:
    benes = F.col("unique_beneficiaries")
    ratio = safe_div(F.col("total_claims"), benes)
    hit = rows.where((benes > 0) & (ratio > F.lit(p.density_ratio)) & (F.col("total_paid") > F.lit(p.density_paid_floor)))
    reason = F.concat(
        F.col("total_claims").cast("string"), F.lit(" claims for "), benes.cast("string"),
        F.lit(" beneficiaries on code "), F.col("hcpcs_code"),
        F.lit(" ("), fmt(ratio, 1), F.lit(" claims per beneficiary)"),
    )
    return _flags(hit, DENSITY, ratio, reason)


def claim_density(spend: DataFrame, providers: DataFrame, params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows with more than ``density_ratio`` claims per beneficiary and paid above the floor."""
    return _density(with_provider(spend, providers, []), params)


# ---------------------------------------------------------------- union


def screen_all(spend: DataFrame, providers: DataFrame, as_of: dt.datetime, benchmarks: DataFrame | None = None,
               params: ScreeningParams = DEFAULT_PARAMS) -> DataFrame:
    """Bag union of the six rule screens, stamped with the run time ``as_of``.

    The rows with their provider's attributes are stored once, so spend is read
    and joined once for all screens; so are the peer benchmarks.
    """
    used = ["billing_npi", "period", "hcpcs_code", "total_paid", "total_claims", "unique_beneficiaries", "taxonomy_desc", "name"]
    rows = stored(with_provider(spend, providers, ["taxonomy_desc", "name"]).select(*used), "screened_rows")
    bench = benchmarks if benchmarks is not None else stored(benchmarks_of(rows), "screened_benchmarks")
    rollup = _provider_rollup(rows)
    parts = [
        _price_outliers(rows, bench, params),
        _concentration(rows, params, rollup),
        _new_entrants(rows, params, "total", rollup),
        _volume(rows, bench, params),
        _percentile(rows, params),
        _density(rows, params),
    ]
    flags = reduce(DataFrame.unionByName, parts)
    return flags.withColumn("detected_at", run_time(as_of)).select(*schemas.FLAG_COLUMNS)


# ------------------------------------------------------- reference SQL

CONCENTRATION_FLAGS_SQL = SCOPED_SPEND_SQL + f"""
, rows AS (SELECT s.*, p.taxonomy_desc, p.name FROM spend s JOIN providers p ON s.billing_npi = p.npi)
, tot AS (SELECT billing_npi, {sql_money_sum('total_paid')} AS total FROM rows GROUP BY 1)
, j AS (SELECT r.*, t.total, r.total_paid / NULLIF(t.total, 0) AS share FROM rows r JOIN tot t USING (billing_npi))
SELECT billing_npi AS npi, '{CONCENTRATION}' AS flag_type, share AS flag_score,
       'Code ' || hcpcs_code || ' makes up ' || {sql_fmt('share * 100.0', 1)} || '% of lifetime paid ($'
       || {sql_fmt('total_paid / 1000.0', 1)} || 'k of $' || {sql_fmt('total / 1000.0', 1)} || 'k)' AS reason
FROM j
WHERE share > 0.95 AND total > 250000
  AND taxonomy_desc IS NOT NULL
  AND taxonomy_desc NOT IN ({", ".join("'" + t.replace("'", "''") + "'" for t in DEFAULT_PARAMS.concentration_exempt_taxonomies)})
  AND name IS NOT NULL AND strpos(name, 'TRANSPORT') = 0
"""

NEW_ENTRANTS_SQL = SCOPED_SPEND_SQL + f"""
, agg AS (SELECT billing_npi, MIN(period) AS first_period, {sql_money_sum('total_paid')} AS amount
          FROM spend GROUP BY 1)
SELECT billing_npi AS npi, '{NEW_ENTRANT}' AS flag_type, 1.0 AS flag_score,
       'Total paid of $' || {sql_fmt('amount / 1000.0', 0)} || 'k since first billing in '
       || strftime(first_period, '%Y-%m') || ' exceeds the new-entrant limit of $'
       || {sql_fmt('1000000.0 / 1000.0', 0)} || 'k' AS reason
FROM agg WHERE first_period > DATE '2020-01-01' AND amount > 1000000
"""

NEW_ENTRANTS_FIRST_MONTH_SQL = SCOPED_SPEND_SQL + f"""
, monthly AS (SELECT billing_npi, period, SUM(CAST(round(total_paid * 100) AS BIGINT)) AS c FROM spend GROUP BY 1, 2)
, firsts AS (SELECT billing_npi, MIN(period) AS first_period FROM monthly GROUP BY 1)
, agg AS (SELECT f.billing_npi, f.first_period, CAST(m.c AS DOUBLE) / 100.0 AS amount
          FROM firsts f JOIN monthly m ON m.billing_npi = f.billing_npi AND m.period = f.first_period)
SELECT billing_npi AS npi, '{NEW_ENTRANT}' AS flag_type, 1.0 AS flag_score,
       'Paid of $' || {sql_fmt('amount / 1000.0', 0)} || 'k in the first billed month '
       || strftime(first_period, '%Y-%m') || ' exceeds the new-entrant limit of $'
       || {sql_fmt('1000000.0 / 1000.0', 0)} || 'k' AS reason
FROM agg WHERE first_period > DATE '2020-01-01' AND amount > 1000000
"""

PERCENTILE_OUTLIERS_SQL = SCOPED_SPEND_SQL + f"""
, rows AS (SELECT s.*, p.taxonomy_desc FROM spend s JOIN providers p ON s.billing_npi = p.npi)
, ranked AS (
  SELECT *, PERCENT_RANK() OVER (PARTITION BY taxonomy_desc, period, hcpcs_code
                                 ORDER BY total_paid ASC NULLS LAST) AS pr
  FROM rows)
SELECT billing_npi AS npi, '{PERCENTILE}' AS flag_type, pr AS flag_score,
       'Paid is in the top ' || {sql_fmt('(1.0 - pr) * 100.0', 2)} || '% of ' || taxonomy_desc
       || ' peers for code ' || hcpcs_code AS reason
FROM ranked WHERE pr >= 0.99 AND total_paid > 50000
"""

CLAIM_DENSITY_SQL = SCOPED_SPEND_SQL + f"""
SELECT billing_npi AS npi, '{DENSITY}' AS flag_type,
       CAST(total_claims AS DOUBLE) / unique_beneficiaries AS flag_score,
       CAST(total_claims AS VARCHAR) || ' claims for ' || CAST(unique_beneficiaries AS VARCHAR)
       || ' beneficiaries on code ' || hcpcs_code || ' ('
       || {sql_fmt('CAST(total_claims AS DOUBLE) / unique_beneficiaries', 1)} || ' claims per beneficiary)' AS reason
FROM spend
WHERE unique_beneficiaries > 0 AND CAST(total_claims AS DOUBLE) / unique_beneficiaries > 20 AND total_paid > 10000
"""
