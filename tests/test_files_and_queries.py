"""Loaders, file round trips, investigation queries and the streaming load."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import AS_OF, payments, providers, spend
from claim_signals import schemas
from claim_signals.operators import investigate
from claim_signals.sources import files
from claim_signals.sources.spend import ingest_spend
from claim_signals.streaming.spend_stream import read_spend_table, start_spend_ingest


def test_clean_paid_keeps_numbers_only(spark):
    values = ["abc", "", "  ", None, "-5", "0", " 12.50 ", "1e3", "1,204.50", "$88.10", "N/A", "7."]
    rows = [("A", None, "X1", "2021-01", v, "3", "1") for v in values]
    extract = spark.createDataFrame(rows, schemas.TEXT_PAYMENTS)
    kept, rejects = files.clean_paid(extract)
    assert sorted(r["total_paid"] for r in kept.collect()) == [-5.0, 0.0, 7.0, 12.5, 1000.0]
    assert rejects.count() == len(values) - 5
    spend_rows = files.load_spend_extract(kept).collect()
    assert {(r["total_claims"], r["unique_beneficiaries"], r["state"]) for r in spend_rows} == {(3, 1, None)}


def test_entity_csv_round_trip_keeps_text_nulls_and_empties(spark, scratch_dir):
    rows = [("0012345678", "ZERO LEAD", None, "Unknown", "OR", "97301", "NPI-1"),
            ("0012345678", "ZERO LEAD", None, "Unknown", "OR", "97301", "NPI-1"),
            ("2", "", "Dentist", "C, WITH COMMA", "OR", "97302-0001", "NPI-2")]
    ents = spark.createDataFrame(rows, "npi string, name string, taxonomy_desc string, city string, state string, "
                                       "postal_code string, org_type string")
    path = os.path.join(scratch_dir, "entities")
    files.write_entities(ents, path)
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).readline().strip()
    assert header == "NPI,Name,Specialty,City,State,PostalCode,OrgType"
    back = files.read_entities(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_ingest_spend_scopes_and_stamps_county(spark):
    pay = payments(spark, [("A", "X1", "2021-01", 10, 1, 1), ("A", "X1", "2021-01", 10, 1, 1), ("Z", "X1", "2021-01", 5, 1, 1)])
    prov = providers(spark, [("A", "a", "Clinic")])
    zips = spark.createDataFrame([("97301", "MERIDIAN", "OR"), ("97302", "MERIDIAN", "OR")], "zip string, county string, state string")
    rows = ingest_spend(pay, prov, zips).collect()
    assert len(rows) == 2
    assert {(r["state"], r["county"], r["period"]) for r in rows} == {("OR", "MERIDIAN", dt.date(2021, 1, 1))}


def test_leads_total_flags_and_spend_before_joining(spark):
    prov = providers(spark, [("A", "Alpha Care", "Clinic", "Ann Lee/Smith"), ("B", "Beta", "Clinic", "")])
    flags = spark.createDataFrame([("A", "T"), ("A", "T"), ("B", "T")], "npi string, flag_type string")
    s = spend(spark, [("A", "X1", "2021-01", 100, 1, 1), ("A", "X1", "2021-02", 100, 1, 1), ("A", "X2", "2021-03", 100, 1, 1)])
    leads = {r["npi"]: r for r in investigate.research_leads(prov, flags, s).collect()}
    assert (leads["A"]["flag_count"], leads["A"]["total_spend"]) == (2, 300.0)
    assert leads["A"]["search_url"] == "https://www.google.com/search?q=Ann%20Lee/Smith+Alpha%20Care"
    assert (leads["B"]["total_spend"], leads["B"]["search_url"]) == (None, None)
    board = {r["npi"]: r for r in investigate.flagged_providers(prov, flags, s).collect()}
    assert (board["A"]["flag_count"], board["A"]["total_spend"], board["B"]["total_spend"]) == (2, 300.0, 0.0)


def test_dossiers_hold_sorted_flags_and_trend(spark):
    prov = providers(spark, [("A", "Alpha", "Clinic"), ("B", "Beta", "Clinic")])
    flags = spark.createDataFrame(
        [("A", "T2", 1.0, "r", dt.datetime(2024, 1, 2)), ("A", "T1", None, None, dt.datetime(2024, 1, 1)), ("Z", "T", 1.0, "r", AS_OF)],
        schemas.FLAGS,
    )
    s = spend(spark, [("A", "X1", "2021-02", 100, 1, 1), ("A", "X2", "2021-01", 50, 1, 1), ("A", "X1", "2021-02", None, 1, 1)])
    cohort = spark.createDataFrame([("A",), ("A",), ("B",), ("Z",)], "npi string")
    d = {r["npi"]: r for r in investigate.provider_dossiers(prov, flags, s, cohort).collect()}
    assert sorted(d) == ["A", "B"]
    assert [f["flag_type"] for f in d["A"]["flags"]] == ["T1", "T2"]
    assert [(t["period"], t["spend"]) for t in d["A"]["spend_trend"]] == [(dt.date(2021, 1, 1), 50.0), (dt.date(2021, 2, 1), 100.0)]
    assert (d["A"]["total_spend"], d["A"]["n_months"]) == (150.0, 2)
    assert (d["B"]["flags"], d["B"]["spend_trend"], d["B"]["total_spend"], d["B"]["n_months"]) == ([], [], 0.0, 0)


def test_integrity_checks(spark):
    prov = spark.createDataFrame([("A",), ("A",), (None,), ("B",)], "npi string")
    spend_ids = spark.createDataFrame([("A",), ("Q",), ("Q",), (None,)], "npi string")
    flags = spark.createDataFrame([("B",), ("R",)], "npi string")
    found = {(r["check"], r["npi"], r["n_rows"]) for r in investigate.check_integrity(prov, spend_ids, flags).collect()}
    assert found == {("null_provider_npi", None, 1), ("duplicate_provider_npi", "A", 2),
                     ("spend_without_provider", "Q", 2), ("flag_without_provider", "R", 1)}


def test_stream_load_survives_restart_without_loss_or_repeats(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "spend", "checkpoint"))
    prov = providers(spark, [("A", "a", "Clinic"), ("B", "b", "Clinic")])
    zips = spark.createDataFrame([("97301", "MERIDIAN", "OR")], "zip string, county string, state string")
    wave1 = [("A", "X1", "2021-01", 10, 1, 1), ("A", "X1", "2021-01", 10, 1, 1), ("Z", "X1", "2021-01", 5, 1, 1)]
    wave2 = [("B", "X2", "2021-02", 20, 2, 1), ("A", "X1", "2021-03", None, 1, None)]
    for wave in (wave1, wave2):
        payments(spark, wave).repartition(2).write.mode("append").parquet(landing)
        q = start_spend_ingest(spark, landing, prov, zips, table, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
        q.stop()
    # a restart with nothing new adds nothing
    q = start_spend_ingest(spark, landing, prov, zips, table, ckpt)
    q.awaitTermination()
    streamed = read_spend_table(spark, table)
    batch = ingest_spend(payments(spark, wave1 + wave2), prov, zips)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    assert streamed.where(F.col("billing_npi") == "Z").count() == 0


def test_save_table_fills_defaults_and_appends(spark, scratch_dir):
    from claim_signals.sources.store import save_table

    path = os.path.join(scratch_dir, "flags")
    first = spark.createDataFrame([("A", "RULE", 1.5)], "npi string, flag_type string, flag_score double")
    save_table(first, "flags", path, "overwrite", as_of=AS_OF)
    save_table(first, "flags", path, "append", as_of=AS_OF)
    back = spark.read.parquet(path).collect()
    assert [tuple(r) for r in back] == [("A", "RULE", 1.5, None, AS_OF)] * 2
    provs = os.path.join(scratch_dir, "providers")
    save_table(spark.createDataFrame([("Z",)], "npi string"), "providers", provs, as_of=AS_OF)
    row = spark.read.parquet(provs).first()
    assert (row["is_excluded"], row["risk_score"], row["last_updated"], row["name"]) == (False, 0.0, AS_OF, None)


def test_csv_readers_keep_ids_as_text(spark, scratch_dir):
    from claim_signals.sources.files import read_exclusions_csv
    from claim_signals.sources.spend import read_payments_csv

    pay = os.path.join(scratch_dir, "pay.csv")
    with open(pay, "w") as fh:
        fh.write("BILLING_PROVIDER_NPI_NUM,SERVICING_PROVIDER_NPI_NUM,HCPCS_CODE,CLAIM_FROM_MONTH,TOTAL_PAID,"
                 "TOTAL_CLAIMS,TOTAL_UNIQUE_BENEFICIARIES\n0000000001,,A0001,2021-01,12.5,3,2\n")
    rows = read_payments_csv(spark, pay).collect()
    assert tuple(rows[0]) == ("0000000001", None, "A0001", "2021-01", 12.5, 3, 2)
    ex = os.path.join(scratch_dir, "ex.csv")
    with open(ex, "w") as fh:
        fh.write(",".join(f"H{i}" for i in range(18)) + "\n")
        fh.write('LAST,FIRST,,,GEN,SPEC,,0000000000,19600101,"1 MAIN, STE 2",TOWN,OR,97301,EX,20200101,00000000,00000000,\n')
    row = read_exclusions_csv(spark, ex).first()
    assert (row["npi"], row["address"], row["excl_date"]) == ("0000000000", "1 MAIN, STE 2", "20200101")


def test_exclusion_reinstatements_list_dated_marks(spark):
    from claim_signals.sources.files import ingest_exclusions

    prov = providers(spark, [("1", "One", "X", None, True), ("2", "Two", "X", None, True), ("3", "Three", "X")])
    cols = ", ".join(f"c{i:02d} string" for i in range(18))

    def row(npi, rein, waiver):
        return ("", "", "", "", "", "", "", npi, "", "", "", "", "", "EX", "20150101", rein, waiver, "")

    ex = ingest_exclusions(spark.createDataFrame(
        [row("1", "20200101", "00000000"), row("1", "00000000", "00000000"), row("2", "00000000", ""),
         row("3", "00000000", "20210505"), row("9", "20200101", "00000000")], cols))
    out = {r["npi"]: r for r in investigate.exclusion_reinstatements(prov, ex).collect()}
    assert sorted(out) == ["1", "3"]
    assert (out["1"]["listed_rows"], out["1"]["reinstated_rows"], out["1"]["latest_rein_date"]) == (2, 1, "20200101")
    assert (out["3"]["waived_rows"], out["3"]["latest_waiver_date"], out["3"]["latest_rein_date"]) == (1, "20210505", None)


def test_scope_labels_need_exactly_one_county(spark):
    import pytest

    from claim_signals.sources.spend import scope_labels

    one = spark.createDataFrame([("97301", "MERIDIAN", "OR"), ("97302", "MERIDIAN", "OR")], "zip string, county string, state string")
    assert tuple(scope_labels(one)) == ("OR", "MERIDIAN")
    two = spark.createDataFrame([("97301", "MERIDIAN", "OR"), ("98001", "OTHER", "WA")], "zip string, county string, state string")
    with pytest.raises(ValueError):
        scope_labels(two)
