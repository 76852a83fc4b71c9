"""Exclusion, ownership, servicing and flag reviews on small made-up tables."""

import datetime as dt
import json

from builders import AS_OF, payments, providers, spend

from claim_signals import schemas
from claim_signals.operators import exclusions, relations, screens
from claim_signals.plans import maintenance, screening
from claim_signals.sources.tables import current


def listing(**values):
    return tuple(values.get(c, "") for c in schemas.EXCLUSION_COLUMNS)


def listings(spark, *rows):
    return spark.createDataFrame([listing(**r) for r in rows], schemas.EXCLUSIONS)


def record(npi, name):
    return (npi, json.dumps({"results": [{"basic": {"organization_name": name}, "taxonomies": [{"desc": "Clinic", "primary": True}]}]}))


def test_only_whole_months_of_an_exclusion_count(spark):
    rows = [("1", "A", m, 10.5, 1, 1, "2") for m in ("2020-01", "2020-02", "2020-02", "2020-06")] + [("3", "A", "2020-05", None, 1, 1)]
    listed = listings(spark, {"npi": "1", "excl_date": "20200115", "rein_date": "20200630"}, {"npi": "1", "excl_date": "20200201", "rein_date": "20200401"},
                      {"npi": "2", "excl_date": "20200601", "rein_date": "00000000"}, {"npi": "3", "excl_date": "20200230"}, {"npi": "3", "excl_date": "20200501", "rein_date": None},
                      {"npi": "0000000000", "excl_date": "20100101"}, {"npi": None, "excl_date": "20100101"})
    found = exclusions.paid_while_excluded(spend(spark, rows), providers(spark, [("1", "One", None), ("3", "Three", None)]), listed)
    feb, may, june = (dt.date(2020, m, 1) for m in (2, 5, 6))
    assert sorted(map(tuple, found.collect())) == [
        ("1", "billing", "One", 2, 1, 21.0, feb, feb), ("2", "servicing", None, 1, 1, 10.5, june, june), ("3", "billing", "Three", 1, 1, 0.0, may, may)]
    assert [r["excl_date"] for r in exclusions.undated_listings(listed).collect()] == ["20200230"]


def test_names_match_without_case_space_and_punctuation(spark):
    listed = listings(spark, *[{"bus_name": "Oak Care, LLC", "state": "OR", "zip": "97301", "excl_type": "a"}] * 2, {"bus_name": " ", "first_name": "Ann", "last_name": None, "state": "OR", "zip": None, "npi": "0"},
                      {"bus_name": "Oak Care LLC", "state": "WA"}, {"bus_name": "Oak Care LLC", "state": "OR", "npi": "7"}, {"bus_name": "--", "state": "OR"})
    found = exclusions.exclusion_name_candidates(providers(spark, [("1", " OAK CARE LLC", None), ("2", "ann", None), ("3", "!", None), ("4", None, None)]), listed)
    assert sorted(map(tuple, found.collect())) == [("1", " OAK CARE LLC", "a", "", True), ("2", "ann", "", "", False)]


def test_groups_follow_links_of_different_kinds(spark):
    def org(npi, name, address=None, zip_code=None, official=None, phone=None, kind="NPI-2"):
        return (npi, name, None, kind, "CITY", "OR", "97301", False, 0.0, official, None, phone, address, None, None, zip_code, AS_OF)

    rows = [org("5", "Oak  care "), org("4", " OAK CARE", "1 Main", "97301-1"), org("3", "Elm", "1 main", " 973012"), org("2", "Oak care", kind="NPI-1"),
            org("1", "Ash", "1 Main", None, "Bo", None), org("6", " ", None, "97301", "Bo", None), org("7", None, "1 Main", "97302", "Bo", "5"), org("8", "Fir", official="BO", phone="5")]
    found = relations.ownership_groups(spark.createDataFrame(rows, schemas.PROVIDERS), spend(spark, [("5", "A", "2020-01", 1.5, 1, 1), ("5", "A", "2020-01", 1.5, 1, 1), ("3", "A", "2020-01", None, 1, 1), ("4", "A", "2020-01", 2, 1, 1)]))
    assert sorted(map(tuple, found.collect())) == [
        ("3", "3", 3, 0.0, 5.0), ("4", "3", 3, 2.0, 5.0), ("5", "3", 3, 3.0, 5.0), ("7", "7", 2, 0.0, 0.0), ("8", "7", 2, 0.0, 0.0)]


def test_servicing_providers_take_the_later_record_and_the_smallest_of_equal_billers(spark):
    rows = [("2", "A", "2020-01", 5, 1, 1, "x"), ("1", "A", "2020-01", 2.5, 2, 1, "x"), ("1", "B", "2020-01", 2.5, 2, 1, "x"), ("3", "A", "2020-01", None, 1, 1, "y"), ("1", "A", "2020-01", 7, 1, 1, None)]
    later = spark.createDataFrame([record("x", "Later"), ("y", None)], "npi string, payload string")
    earlier = spark.createDataFrame([record("x", "Earlier"), record("y", "Why")], "npi string, payload string")
    found = relations.servicing_study(spend(spark, rows), later, earlier)
    assert sorted(map(tuple, found.collect())) == [("x", "Later", "Clinic", 10.0, 5, 2, "1", 0.5), ("y", "Why", "Clinic", 0.0, 1, 1, "3", None)]
    assert tuple(relations.unattributed_spend(spend(spark, rows)).first()) == (1, 7.0)


def test_flags_are_new_kept_or_withdrawn(spark):
    flags = lambda rows: spark.createDataFrame([(npi, kind, 1.0, "", None) for npi, kind in rows], schemas.FLAGS)
    old = flags([("1", screens.PRICE), ("1", screens.PRICE), ("2", screens.DENSITY), (None, screens.PRICE), ("3", "MODEL")])
    fresh = flags([("1", screens.PRICE), ("2", screens.PRICE)])
    assert sorted(map(tuple, screening.flag_changes(old, fresh).collect())) == [
        ("1", screens.PRICE, 2, 1, "kept"), ("2", screens.DENSITY, 1, 0, "withdrawn"), ("2", screens.PRICE, 0, 1, "new")]


def test_every_national_biller_gets_a_row(spark):
    paid = payments(spark, [("1", "A", "2020-01", 5, 1, 1), ("2", "A", "2021-01", 2_000_000, 1, 1), ("3", "A", "2019-01", None, 1, 1)])
    docs = spark.createDataFrame([record("2", "Two"), ("3", None)], "npi string, payload string")
    # all of the second one's money is one row, billed by a newcomer: two flags
    found = maintenance.national_screening(paid, providers(spark, [("1", "One", "Clinic"), ("9", "Idle", None)]), docs, listings(spark, {"npi": "3"}), AS_OF)
    assert sorted(map(tuple, found.collect())) == [
        ("1", "One", "Clinic", False, 5.0, 0), ("2", "Two", "Clinic", False, 2_000_000.0, 2), ("3", None, None, True, 0.0, 0), ("9", "Idle", None, False, 0.0, 0)]
    assert [r["npi"] for r in current(spark, "unresolved_billers").collect()] == ["3"]
