"""Loaders on awkward input, stored tables, and plans that hold for a provider with a large share of all rows."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from builders import AS_OF, payments, providers, spend
from claim_signals import jobs, schemas
from claim_signals.operators import explore, features, investigate, registry, screens
from claim_signals.plans import maintenance
from claim_signals.sources import files
from claim_signals.sources.spend import ingest_spend, write_spend
from claim_signals.sources.tables import current, publish, publish_parts

ZIPS = "zip string, county string, state string"


@pytest.mark.parametrize("month", ["2021-13", "2021-01\n", " 2021-01", "202101"])
def test_bad_month_of_an_unknown_biller_fails_the_load(spark, month):
    zips = spark.createDataFrame([("97301", "MERIDIAN", "OR")], ZIPS)
    known = providers(spark, [("A", "a", "Clinic")])
    good = [("A", "X", "2021-01", 5, 1, 1), ("Z", "X", "2021-02", 5, 1, 1)]
    assert ingest_spend(payments(spark, good), known, zips).count() == 1
    with pytest.raises(Exception, match="unparseable claim month"):
        ingest_spend(payments(spark, [*good, ("Z", "X", month, 5, 1, 1)]), known, zips).collect()


def test_amounts_are_trimmed_of_all_white_space_and_rejects_kept(spark):
    amounts = ["\t12.5", "7 ", " 3\r\n", "1 2", "", None, "$5"]
    rows = [("A", None, "X", "2021-01", a, "1", "1") for a in amounts]
    kept, rejects = files.clean_paid(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in schemas.RAW_PAYMENT_COLUMNS)))
    assert sorted(r.total_paid for r in kept.collect()) == [3.0, 7.0, 12.5]
    assert rejects.count() == 4


def test_entity_file_keeps_every_text(spark, scratch_dir):
    texts = [" PAD ", "line\nbreak", "\\N", "", None, 'say "x", y', "back\\slash", "tab\t"]
    columns = list(schemas.ENTITY_HEADERS.values())
    rows = [tuple(str(i) if c == "npi" else t for c in columns) for i, t in enumerate(texts)]
    entities = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    files.write_entities(entities, f"{scratch_dir}/entities")
    assert sorted(files.read_entities(spark, f"{scratch_dir}/entities").select(*columns).collect()) == sorted(entities.collect())


def test_registry_document_with_a_repeated_key_is_usable(spark):
    payload = '{"result_count": 1, "result_count": 1, "results": [{"number": "1", "basic": {"organization_name": "ACME"}}]}'
    docs = spark.createDataFrame([("1", payload), ("2", "{")], "npi string, payload string")
    assert [(r.npi, r.name) for r in registry.flatten_registry(docs).collect()] == [("1", "ACME")]
    assert [r.npi for r in registry.registry_quarantine(docs).collect()] == ["2"]


def test_build_providers_has_every_biller(spark):
    address = '"addresses": [{"address_purpose": "LOCATION", "city": "C", "state": "OR", "postal_code": "%s"}]'
    document = '{"results": [{"number": "%s", "basic": {"organization_name": "%s"}, ' + address + "}]}"
    docs = spark.createDataFrame([(n, document % (n, f"ORG {n}", z)) for n, z in (("A", "97301"), ("B", "97301"), ("Z", "10001"))], "npi string, payload string")
    zips = spark.createDataFrame([("97301", "MERIDIAN", "OR")], ZIPS)
    spend_file = payments(spark, [("Z", "X", "2021-01", 5, 1, 1), ("Y", "X", "2021-01", 5, 1, 1), ("Y", "X", "2021-02", 5, 1, 1)])
    got = maintenance.build_providers(docs, zips, spend_file, providers(spark, [("A", "old", None), ("K", "kept", None)]), AS_OF)
    assert sorted((r.npi, r.name) for r in got.collect()) == [("A", "ORG A"), ("B", "ORG B"), ("K", "kept"), ("Y", None), ("Z", "ORG Z")]


def test_stored_tables_are_replaced_not_extended(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job, table in ((jobs.peer_benchmarks, "benchmarks"), (jobs.screen_all, "flags")):
        first, second = job(spark, folder), job(spark, folder)
        assert first.count() == second.count() == current(spark, table).count() > 0
    publish(spark.range(3), "numbers")
    assert publish(current(spark, "numbers").where("id > 0"), "numbers").count() == 2


def test_jobs_in_a_row_keep_the_stored_tables(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    spark.conf.set("spark.claimSignals.tables", f"{scratch_dir}/tables")
    try:
        rules = jobs.screen_all(spark, folder).count()
        model = jobs.ml_screening(spark, folder).count()
        for _ in range(2):
            jobs.ml_screening(spark, folder)
        kinds = {r["flag_type"]: r["count"] for r in current(spark, "flags").groupBy("flag_type").count().collect()}
        assert kinds.pop("ML_ISOLATION_FOREST") == model and sum(kinds.values()) == rules > 0
        assert {r.change for r in jobs.flag_changes(spark, folder).collect()} == {"kept"}
        for job, table in ((jobs.ingest_spend, "spend"), (jobs.ingest_exclusions, "exclusions")):
            first = sorted(map(str, job(spark, folder).collect()))
            assert first == sorted(map(str, job(spark, folder).collect())) == sorted(map(str, current(spark, table).collect()))
        flags = jobs.run_screening(spark, folder)
        assert flags.count() == rules + model == current(spark, "flags").count()
        assert current(spark, "providers").where("is_excluded").count() == jobs.refresh_exclusions(spark, folder).first().excluded_providers
    finally:
        spark.conf.unset("spark.claimSignals.tables")


def test_replaced_parts_leave_the_files_of_the_others(spark):
    rows = lambda *r: spark.createDataFrame(r, "month string, n long")
    publish(rows(("a", 1), ("b", 2), ("c", 3)), "parts", ["month"])
    before = set(current(spark, "parts").inputFiles())
    now = publish_parts(rows(("b", 5), ("d", 4)), "parts", ["month"], ["b", "c", "d"])
    assert sorted(map(tuple, now.collect())) == [("a", 1), ("b", 5), ("d", 4)]
    assert len(before & set(now.inputFiles())) == 1
    assert publish_parts(rows(("x", 1)).limit(0), "parts", ["month"], ["a", "b", "d"]).count() == 0
    with pytest.raises(LookupError):
        current(spark, "never published")


def test_sums_of_a_provider_are_formed_before_its_rows_are_shuffled(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.provider_totals, jobs.provider_monthly, jobs.repeated_spend_grain):
            plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString().split("\n")
            scan = next(i for i, line in enumerate(plan) if "payments.parquet" in line)
            above = "\n".join(plan[:scan][::-1])
            assert re.search("partial_|HashAggregate", above[: above.index("Exchange")])
        # Where rows must be joined first, a provider is dealt out to several tasks.
        plan = jobs.Inputs(spark, f"{data_root}/sf0.001").spend._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(billing_npi#\d+, _part#\d+", plan)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_all_screens_share_one_read_of_spend(spark, data_root):
    t = jobs.Inputs(spark, f"{data_root}/sf0.001")
    flags = screens.screen_all(t.all_spend, t.providers, AS_OF)
    assert not [f for f in flags.inputFiles() if "payments" in f]


def test_spend_files_follow_the_data_not_the_tasks(spark, scratch_dir):
    rows = spend(spark, [(f"P{i}", "X", f"2021-0{1 + i % 3}", i, 1, 1) for i in range(60)]).repartition(20)
    write_spend(rows.withColumn("state", F.lit("OR")), f"{scratch_dir}/spend")
    assert len(spark.read.parquet(f"{scratch_dir}/spend").inputFiles()) == 3


def test_headlines_worked_by_hand(spark):
    rows = spend(spark, [("A", "X", "2021-01", 10.25, 1, 1), ("A", "Y", "2021-01", None, 2, 1), ("A", "X", "2021-03", -0.25, 1, 1), ("B", "X", "2021-02", 5, 3, 1), ("B", "X", "2021-02", 5, 3, 1)])
    known = providers(spark, [("A", "a", "T"), ("B", "b", None), ("C", "c", None)])
    flags = spark.createDataFrame([("A", "F", 1.0, "r", AS_OF)] * 2, schemas.FLAGS)
    assert tuple(investigate.summary(rows, known, flags).first()) == (20.0, 3, 2)
    totals = {r.npi: (r.total_paid, r.total_claims, r.first_period, r.last_period, r.n_rows, r.n_codes) for r in features.provider_totals(rows).collect()}
    assert totals == {"A": (10.0, 4, dt.date(2021, 1, 1), dt.date(2021, 3, 1), 3, 2), "B": (10.0, 6, dt.date(2021, 2, 1), dt.date(2021, 2, 1), 2, 1)}
    assert [tuple(r) for r in features.repeated_spend_grain(rows).collect()] == [("B", "X", dt.date(2021, 2, 1), 2, 0, 1)]
    assert tuple(explore.spend_overview(rows).first())[:2] == (20.0, 2)
    trend = investigate.spend_trend(rows, spark.createDataFrame([("A",), ("A",)], "npi string"))
    assert sorted(tuple(r) for r in trend.collect()) == [("A", dt.date(2021, 1, 1), 10.25), ("A", dt.date(2021, 3, 1), -0.25)]
