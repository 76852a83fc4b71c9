"""What the exclusion list says about money already paid, and about providers it does not name by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claim_signals.functions.exprs import cents
from claim_signals.sources.tables import stored


def list_date(text: Column) -> Column:
    """The date of a ``YYYYMMDD`` text; null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))


def _names_an_id() -> Column:
    """Whether a listing has an NPI: null, blank and all zeros stand for none."""
    return F.coalesce(~F.col("npi").rlike(r"\A\s*0*\s*\z"), F.lit(False))


def undated_listings(exclusions: DataFrame) -> DataFrame:
    """Listings with an NPI whose exclusion date is not a valid date, so that no month can be tested against them."""
    return exclusions.where(_names_an_id() & list_date(F.col("excl_date")).isNull())


def paid_while_excluded(spend: DataFrame, providers: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Money paid for months that lie wholly within an exclusion, per provider and role (``billing`` or ``servicing``).

    A listing without a valid reinstatement date never ends, and waivers are
    ignored. Spend is summed up by provider, role and month before it meets
    the list, so a provider with many rows is not gathered, and several
    listings for a month count it once.
    """
    roles = F.explode(F.array(
        F.struct(F.lit("billing").alias("role"), F.col("billing_npi").alias("npi")),
        F.struct(F.lit("servicing").alias("role"), F.col("servicing_npi").alias("npi")),
    ))
    monthly = (
        spend.select(roles.alias("r"), "period", cents("total_paid").alias("cents")).select("r.*", "period", "cents")
        .where("npi is not null").groupBy("npi", "role", "period").agg(F.count("*").alias("n_rows"), F.sum("cents").alias("cents"))
    )
    listed = exclusions.where(_names_an_id()).select(
        F.col("npi").alias("_npi"), list_date(F.col("excl_date")).alias("_from"), list_date(F.col("rein_date")).alias("_until"),
    ).where("_from is not null").distinct()
    covered = (F.col("npi") == F.col("_npi")) & (F.col("period") >= F.col("_from")) & (
        F.col("_until").isNull() | (F.last_day("period") < F.col("_until")))
    counted = monthly.join(listed, covered, "left_semi").groupBy("npi", "role").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_months"),
        (F.coalesce(F.sum("cents"), F.lit(0)).cast("double") / 100.0).alias("total_paid"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
    )
    return counted.join(providers.select("npi", "name"), "npi", "left").select(
        "npi", "role", "name", "n_rows", "n_months", "total_paid", "first_period", "last_period")


def _letters(name: Column) -> Column:
    """A name for comparison: upper case, A-Z and digits only; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.upper(name), "[^A-Z0-9]", ""), F.lit(""))


def _unnumbered(exclusions: DataFrame) -> DataFrame:
    """Listings without an NPI, equal ones once, with the name they list."""
    person = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    business = F.when(F.col("bus_name").rlike(r"\S"), F.col("bus_name"))
    return exclusions.where(~_names_an_id()).distinct().withColumn("listed_name", F.coalesce(business, person))


def exclusion_name_candidates(providers: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Providers whose name and state are those of a listing without an NPI, for a person to confirm.

    Listings that are equal in every column count once. ``same_zip`` tells
    whether the first five characters of the ZIP codes agree as well.
    """
    listings = _unnumbered(exclusions).select(
        _letters(F.col("listed_name")).alias("_name"), F.col("state").alias("_state"), F.substring("zip", 1, 5).alias("_zip"), "excl_type", "excl_date")
    match = (_letters(F.col("name")) == F.col("_name")) & (F.col("state") == F.col("_state"))
    same_zip = F.coalesce(F.substring("postal_code", 1, 5) == F.col("_zip"), F.lit(False))
    return providers.select("npi", "name", "state", "postal_code").join(listings, match).select(
        "npi", "name", "excl_type", "excl_date", same_zip.alias("same_zip"))


# Names are compared if they have this many letters; shorter ones are too often within two edits of another.
LEAST_LETTERS = 8
MOST_EDITS = 2


def _thirds() -> Column:
    """The three parts of a name, with its length and their number: two edits leave one of them whole."""
    size = "length(name) div 3"
    part = f"substring(name, i * ({size}) + 1, if(i < 2, {size}, length(name)))"
    return F.expr(f"transform(sequence(0, 2), i -> struct(length(name) as length, i as third, {part} as text))")


def _thirds_it_may_share() -> Column:
    """All texts of a name that may stand for a third of another one within reach: its length differs by two at most, and so does the place."""
    size = "if(i < 2, l div 3, l - 2 * (l div 3))"
    places = f"sequence(greatest(0, i * (l div 3) - {MOST_EDITS}), least(i * (l div 3) + {MOST_EDITS}, length(name) - {size}))"
    texts = f"transform({places}, at -> struct(l as length, i as third, substring(name, at + 1, {size}) as text))"
    lengths = f"sequence(greatest({LEAST_LETTERS}, length(name) - {MOST_EDITS}), length(name) + {MOST_EDITS})"
    return F.array_distinct(F.expr(f"flatten(transform({lengths}, l -> flatten(transform(sequence(0, 2), i -> {texts}))))"))


def misspelt_exclusions(providers: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Providers whose name is one or two edits away from that of a listing without an NPI in their state, for a person to confirm.

    Case, spaces and punctuation play no part. An edit inserts, deletes or
    replaces one character. Two edits change at most two thirds of a name, so only
    names that share a third are compared; each distinct name is compared once,
    however many providers bear it.
    """
    names = lambda rows, name: rows.select("state", _letters(name).alias("name")).where(F.length("name") >= LEAST_LETTERS).where("state is not null").distinct()
    listings = stored(_unnumbered(exclusions), "unnumbered_listings")
    ours = names(providers, F.col("name")).select("state", "name", F.explode(_thirds()).alias("key"))
    theirs = names(listings, F.col("listed_name")).select("state", F.col("name").alias("other"), F.explode(_thirds_it_may_share()).alias("key"))
    edits = F.levenshtein("name", "other", MOST_EDITS)
    near = ours.join(theirs, ["state", "key"]).where(F.col("name") != F.col("other")).withColumn("edits", edits).where("edits > 0").select("state", "name", "other", "edits").distinct()
    near = near.toDF("_state", "_name", "_other", "edits")
    listed = listings.select("listed_name", "excl_type", "excl_date", F.col("state").alias("_listed_state"))
    found = providers.select("npi", "name", "state").join(near, (_letters(F.col("name")) == F.col("_name")) & (F.col("state") == F.col("_state")))
    return found.join(listed, (_letters(F.col("listed_name")) == F.col("_other")) & (F.col("_listed_state") == F.col("_state"))).select(
        "npi", "name", "listed_name", "excl_type", "excl_date", "edits")


MISSPELT_EXCLUSIONS_SQL = """
WITH listings AS (
  SELECT DISTINCT * FROM exclusion_list WHERE npi IS NULL OR regexp_full_match(npi, '\\s*0*\\s*')),
named AS (
  SELECT *, CASE WHEN regexp_matches(busname, '\\S') THEN busname
                 ELSE COALESCE(firstname, '') || ' ' || COALESCE(lastname, '') END AS listed_name FROM listings),
clean AS (SELECT *, regexp_replace(upper(listed_name), '[^A-Z0-9]', '', 'g') AS other FROM named),
ours AS (SELECT npi, name, state, regexp_replace(upper(name), '[^A-Z0-9]', '', 'g') AS letters FROM providers)
SELECT o.npi, o.name, c.listed_name, c.excltype AS excl_type, c.excldate AS excl_date, CAST(levenshtein(o.letters, c.other) AS INTEGER) AS edits
FROM ours o JOIN clean c ON o.state = c.state
WHERE length(o.letters) >= 8 AND length(c.other) >= 8 AND levenshtein(o.letters, c.other) BETWEEN 1 AND 2
"""
