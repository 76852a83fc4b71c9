"""Registry flattening, scope discovery and provider maintenance.

The registry payloads below are made up for the tests; no NPI is real.
"""

import json

from builders import AS_OF, providers
from claim_signals.operators import providers as ops
from claim_signals.operators import registry
from claim_signals.sources.files import ingest_exclusions


def doc(result=None, **extra):
    body = {"result_count": 1, "results": [result] if result is not None else []}
    body.update(extra)
    return json.dumps(body)


FULL = {
    "number": "1",
    "enumeration_type": "NPI-2",
    "basic": {"organization_name": "", "first_name": " ANA", "last_name": "ROE ",
              "authorized_official_first_name": "ZED", "authorized_official_last_name": "QUILL",
              "authorized_official_title_or_position": "CEO", "authorized_official_telephone_number": "555"},
    "taxonomies": [{"code": "a", "desc": "Secondary", "primary": False}, {"code": "b", "desc": "Main", "primary": True}],
    "addresses": [{"address_purpose": "MAILING", "address_1": "PO BOX 1", "city": "M", "state": "OR", "postal_code": "973019999"},
                  {"address_purpose": "LOCATION", "address_1": "1 MAIN", "city": "L", "state": "OR", "postal_code": "97302-1234"}],
}


def registry_table(spark, rows):
    return spark.createDataFrame(rows, "npi string, payload string")


def test_flatten_registry_rules(spark):
    no_desc = dict(FULL, taxonomies=[{"code": "c", "primary": True}])
    null_desc = dict(FULL, taxonomies=[{"code": "c", "desc": None, "primary": True}])
    no_addr = dict(FULL, addresses=[], enumeration_type=None)
    no_type = {k: v for k, v in FULL.items() if k != "enumeration_type"}
    no_official = dict(FULL, basic={"organization_name": "ORG"})
    reg = registry_table(spark, [
        ("1", doc(FULL)), ("2", doc(no_desc)), ("3", doc(null_desc)), ("4", doc(no_addr)), ("5", doc(no_type)),
        ("6", doc(no_official)), ("7", None), ("8", '{"results": [ {"bad"'), ("9", doc()), ("10", '{"x": 1}'),
    ])
    flat = {r["npi"]: r for r in registry.flatten_registry(reg).collect()}
    assert sorted(flat) == ["1", "2", "3", "4", "5", "6"]
    one = flat["1"]
    assert (one["name"], one["taxonomy_desc"], one["org_type"]) == ("ANA ROE", "Main", "NPI-2")
    assert (one["city"], one["postal_code"], one["mailing_address"], one["mailing_zip"]) == ("L", "97302-1234", "PO BOX 1", "973019999")
    assert (one["auth_official_name"], one["auth_official_title"]) == ("ZED QUILL", "CEO")
    assert flat["2"]["taxonomy_desc"] == "Unknown"
    assert flat["3"]["taxonomy_desc"] is None
    assert (flat["4"]["city"], flat["4"]["mailing_city"], flat["4"]["org_type"]) == ("Unknown", None, None)
    assert flat["5"]["org_type"] == "Unknown"
    assert (flat["6"]["name"], flat["6"]["auth_official_name"], flat["6"]["auth_official_title"]) == ("ORG", None, None)
    causes = {r["npi"]: r["cause"] for r in registry.registry_quarantine(reg).collect()}
    assert causes == {"7": "null_payload", "8": "unparseable", "9": "no_results", "10": "no_results"}
    assert len(flat) + len(causes) == reg.count()


def test_scope_matches_first_five_characters_of_any_address(spark):
    other = dict(FULL, addresses=[{"address_purpose": "LOCATION", "postal_code": "12345"}])
    second_result = json.dumps({"results": [other, FULL]})
    reg = registry_table(spark, [("1", doc(FULL)), ("2", doc(other)), ("3", second_result), ("4", None), ("5", doc())])
    zips = spark.createDataFrame([("97301", "MERIDIAN", "OR")], "zip string, county string, state string")
    assert sorted(r["npi"] for r in registry.scope_providers(reg, zips).collect()) == ["1", "3"]


def test_cohort_entities_use_exact_ids(spark):
    reg = registry_table(spark, [("1", doc(FULL)), ("2", doc())])
    cohort = spark.createDataFrame([("1",), ("1",), (" 1",), ("2",), ("3",)], "npi string")
    ents = registry.cohort_entities(cohort, reg).collect()
    assert [(r["npi"], r["specialty"]) for r in ents] == [("1", "Main")]


def test_apply_enrichment_overwrites_with_nulls_and_keeps_flags(spark):
    p = providers(spark, [("1", "OLD", "Clinic", "OLD OFFICIAL", True), ("2", "KEEP", "Clinic", None)])
    details = registry.flatten_registry(registry_table(spark, [("1", doc(dict(FULL, basic={"organization_name": "NEW"})))]))
    out = {r["npi"]: r for r in ops.apply_enrichment(p, details, AS_OF).collect()}
    assert (out["1"]["name"], out["1"]["auth_official_name"], out["1"]["is_excluded"]) == ("NEW", None, True)
    assert out["1"]["last_updated"] == AS_OF
    assert out["2"]["name"] == "KEEP" and len(out) == 2


def test_enrichment_queue_orders_by_flags_then_npi(spark):
    p = providers(spark, [("3", "c", "X"), ("1", "a", "X"), ("2", "b", "X"), ("4", "d", "X", "HAS OFFICIAL")])
    flags = spark.createDataFrame([("2", "T"), ("2", "T"), ("4", "T"), (None, "T")], "npi string, flag_type string")
    q = ops.enrichment_queue(p, flags, n=2).collect()
    assert [(r["npi"], r["flag_count"]) for r in q] == [("2", 2), ("1", 0)]


def test_upsert_binds_by_name_and_backfill_adds_stubs_once(spark):
    p = providers(spark, [("1", "OLD", "Clinic", "OFFICIAL")])
    ents = spark.createDataFrame(
        [("1", "NEW", None, "CITY1", "OR", "97301", "NPI-1"), ("9", "NINE", "Dentist", "C9", "OR", "97302", "NPI-2"),
         ("9", "NINE", "Dentist", "C9", "OR", "97302", "NPI-2")],
        "npi string, name string, specialty string, city string, state string, postalcode string, orgtype string",
    )
    up = {r["npi"]: r for r in ops.upsert_providers(p, ents, AS_OF).collect()}
    assert (up["1"]["name"], up["1"]["taxonomy_desc"], up["1"]["org_type"], up["1"]["auth_official_name"]) == ("NEW", None, "NPI-1", "OFFICIAL")
    assert (up["9"]["city"], up["9"]["is_excluded"], up["9"]["risk_score"], up["9"]["last_updated"]) == ("C9", False, 0.0, AS_OF)
    ids = spark.createDataFrame([("1",), ("5",), ("5",), (None,)], "npi string")
    once = ops.backfill_providers(p, ids, AS_OF)
    assert sorted(r["npi"] for r in once.collect()) == ["1", "5"]
    assert once.where("npi = '5' AND name IS NULL AND is_excluded = false").count() == 1
    assert ops.backfill_providers(once, ids, AS_OF).count() == 2


def test_mark_excluded_never_clears_and_ignores_placeholders(spark):
    p = providers(spark, [("1", "a", "X", None, False), ("2", "b", "X", None, True), ("0", "z", "X"), ("3", "c", "X")])
    cols = ["c%02d" % i for i in range(18)]
    listed = [("", "", "", "", "", "", "", npi, "", "", "", "", "", "EX", "20200101", "00000000", "00000000", "")
              for npi in ["1", "1", "0", None, "0000000000"]]
    ex = ingest_exclusions(spark.createDataFrame(listed, ", ".join(f"{c} string" for c in cols)))
    out = {r["npi"]: r["is_excluded"] for r in ops.mark_excluded(p, ex).collect()}
    assert out == {"1": True, "2": True, "0": False, "3": False}


MISSING = object()


def _flatten_by_hand(npi, payload):
    """Plain-Python statement of the flattening rules, used as a brute-force check."""
    if payload is None:
        return None
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    results = doc.get("results") if isinstance(doc, dict) else None
    if not isinstance(results, list) or not results:
        return None
    r = results[0] if isinstance(results[0], dict) else {}
    basic = r.get("basic") or {}

    def text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))

    def person(a, b):
        return " ".join(x for x in (text(a), text(b)) if x is not None).strip()

    org = basic.get("organization_name")
    name = org if org not in (None, "") else person(basic.get("first_name"), basic.get("last_name"))
    taxes = r.get("taxonomies") if isinstance(r.get("taxonomies"), list) else []
    prim = [t for t in taxes if isinstance(t, dict) and t.get("primary") is True]
    tax = prim[0] if prim else (taxes[0] if taxes else MISSING)

    def field_or_unknown(obj, key):
        if obj is MISSING or not isinstance(obj, dict) or key not in obj:
            return "Unknown"
        return text(obj[key])

    addrs = r.get("addresses") if isinstance(r.get("addresses"), list) else []

    def pick(purpose):
        hits = [a for a in addrs if isinstance(a, dict) and a.get("address_purpose") == purpose]
        return hits[0] if hits else (addrs[0] if addrs else MISSING)

    loc, mail = pick("LOCATION"), pick("MAILING")
    official = person(basic.get("authorized_official_first_name"), basic.get("authorized_official_last_name"))

    def mailing(key):
        return None if mail is MISSING or not isinstance(mail, dict) else text(mail.get(key))

    return (
        npi, name, field_or_unknown(tax, "desc"), field_or_unknown(r, "enumeration_type"),
        field_or_unknown(loc, "city"), field_or_unknown(loc, "state"), field_or_unknown(loc, "postal_code"),
        official or None, text(basic.get("authorized_official_title_or_position")),
        text(basic.get("authorized_official_telephone_number")),
        mailing("address_1"), mailing("city"), mailing("state"), mailing("postal_code"),
    )


def test_flatten_matches_brute_force_on_test_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        reg = spark.read.parquet(f"{data_root}/{folder}/registry.parquet")
        want = [_flatten_by_hand(r["npi"], r["payload"]) for r in reg.collect()]
        want = sorted((w for w in want if w is not None), key=str)
        got = sorted(map(tuple, registry.flatten_registry(reg).collect()), key=str)
        assert got == want


def test_scope_matches_brute_force_on_test_tables(spark, data_root):
    reg = spark.read.parquet(f"{data_root}/sf0.01/registry.parquet")
    zips = spark.read.parquet(f"{data_root}/sf0.01/scope_zips.parquet")
    county = {r["zip"] for r in zips.collect()}
    want = set()
    for r in reg.collect():
        try:
            doc = json.loads(r["payload"]) if r["payload"] is not None else None
        except ValueError:
            continue
        for res in (doc or {}).get("results") or []:
            for a in (res or {}).get("addresses") or []:
                if str((a or {}).get("postal_code") or "")[:5] in county:
                    want.add(r["npi"])
    assert {r["npi"] for r in registry.scope_providers(reg, zips).collect()} == want
