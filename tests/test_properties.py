"""Property-based and plan-shape checks of flattening, the province lookup and encryption."""

from __future__ import annotations

import base64
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nestflow.operators.crypto import decrypt_columns, encrypt_columns
from nestflow.operators.nested import flatten
from nestflow.plans import basics

SCHEMA = ("id int, s array<string>, c array<struct<a:string,b:string>>, k array<string>,"
          " t struct<x:int,y:array<int>>")



def maybe_list(inner):
    return st.one_of(st.none(), st.lists(inner, max_size=3))


records = st.lists(st.tuples(maybe_list(st.one_of(st.none(), st.text(max_size=3))),
                             maybe_list(st.one_of(st.none(), st.tuples(st.text(max_size=2), st.none()))),
                             maybe_list(st.text(max_size=2)),
                             st.one_of(st.none(), st.tuples(st.integers(0, 9), maybe_list(st.integers(0, 9))))),
                   min_size=1, max_size=6)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _n(a):
    return max(1, len(a)) if a is not None else 1


@SETTINGS
@given(records)
def test_flat_row_count_is_product_and_idempotent(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    out = flatten(df, keep=("k",))
    expected = sum(_n(r[0]) * _n(r[1]) * _n(r[3][1] if r[3] is not None else None) for r in rows)
    assert out.count() == expected
    assert flatten(out, keep=("k",)).collect() == out.collect()
    kept = {r.id: r.k for r in out.collect()}
    assert all(kept[i] == r[2] for i, r in enumerate(rows))


texts = st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=8)


@SETTINGS
@given(texts)
def test_decryption_inverts_encryption(spark, values):
    # A made-up key for the test (32 bytes, URL-safe base64), not a real secret.
    key = spark.createDataFrame([(base64.urlsafe_b64encode(bytes(range(32))).decode(),)], "key string")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    back = decrypt_columns(encrypt_columns(df, ["v"], key), ["v"], key)
    assert sorted(back.collect()) == sorted(df.collect())


@SETTINGS
@given(st.integers(0, 99), st.integers(1, 255))
def test_any_changed_token_byte_is_rejected(spark, position, flip):
    # A made-up key and a deliberately corrupted token, for the test only.
    key = spark.createDataFrame([(base64.urlsafe_b64encode(bytes(range(32))).decode(),)], "key string")
    token = encrypt_columns(spark.createDataFrame([("Chaussée d’Ixelles",)], "v string"), ["v"], key).first().v
    raw = bytearray(base64.urlsafe_b64decode(token))
    raw[position % len(raw)] ^= flip
    bad = base64.urlsafe_b64encode(bytes(raw)).decode()
    df = spark.createDataFrame([(bad,)], "v string")
    try:
        decrypt_columns(df, ["v"], key).collect()
    except Exception:
        return
    raise AssertionError("a changed token was accepted")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_and_province_plans_stay_in_the_jvm_without_shuffles(spark, sf001):
    feed = spark.read.parquet(sf001 + "/place_feed.parquet")
    for df in (flatten(feed), basics.records_with_province(spark, sf001)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_encryption_plan_has_no_python(spark, sf0001):
    from nestflow.plans import publish
    plan = _plan(publish.encrypt_address(spark, sf0001))
    assert "EvalPython" not in plan


def test_fernet_specification_vector(spark):
    """The example of the public Fernet specification (its key is published, not a secret)."""
    from nestflow.functions import fernet
    key = spark.createDataFrame([("cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4=",)], "key string")
    token = ("gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7Jcbmr"
             "R64jVmpU4IwqDA==")
    k = fernet.KeyColumns.from_keys(key)
    df = spark.createDataFrame([("hello",)], "t string")
    from pyspark.sql import functions as F
    body = F.concat(F.unhex(F.lit("80")), F.unhex(F.lpad(F.hex(F.lit(499162800).cast("bigint")), 16, "0")),
                    F.aes_encrypt(F.encode("t", "UTF-8"), k.enc_key, F.lit("CBC"), F.lit("PKCS"),
                                  F.unhex(F.lit("000102030405060708090a0b0c0d0e0f"))))
    assert df.select(fernet.seal(body, k).alias("x")).first().x == token
    back = decrypt_columns(spark.createDataFrame([(token,)], "v string"), ["v"], key).first().v
    assert back == "hello"


def _read_schema(df) -> str:
    plan = _plan(df)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    return scan.split("ReadSchema: ", 1)[1]


def test_scans_read_only_the_needed_columns(spark, sf001):
    from nestflow.plans import history, postal
    assert _read_schema(history.late_rows_report(spark, sf001)) == \
        "struct<brand:string,pulled_at:timestamp,ingested_at:timestamp>"
    assert _read_schema(postal.places_per_province(spark, sf001)) == \
        "struct<placeId:int,address:struct<postalcode:string>>"


def _province_rule(code):
    """The lookup rule written out in Python, for comparison."""
    from nestflow.functions.postal import PROVINCE_RANGES
    if code is None:
        return None
    t = code.strip(" \t\n\r\f\v")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all(c in "0123456789" for c in body):
        return None
    value = int(t)
    for lo, hi, label in PROVINCE_RANGES:
        if lo <= value <= hi:
            return label
    return None


codes = st.one_of(st.none(), st.text(alphabet=" \t+-0123456789L", max_size=8),
                  st.integers(-20000, 20000).map(str), st.integers(0, 99999).map(lambda v: f" {v:05d} "))


@SETTINGS
@given(st.lists(codes, min_size=1, max_size=30))
def test_province_lookup_matches_the_rule(spark, values):
    from nestflow.functions.postal import province_of
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, code string")
    got = {r.i: r.p for r in df.select("i", province_of(F.col("code")).alias("p")).collect()}
    assert got == {i: _province_rule(v) for i, v in enumerate(values)}


dates = st.dates(min_value=dt.date(2026, 1, 1), max_value=dt.date(2026, 3, 1))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), dates, st.integers(0, 6)), min_size=1, max_size=15))
def test_closure_merge_matches_brute_force(spark, closures):
    from nestflow.plans.coverage import merged_closures
    rows = [(pid, "clp", None, [(start.isoformat(), (start + dt.timedelta(days=length)).isoformat())])
            for pid, start, length in closures]
    schema = ("placeId int, brand string, pulled_at timestamp,"
              " temporaryClosures array<struct<`from`:string,till:string>>")
    got = sorted((r.placeId, r.closed_from, r.closed_till, r.n_announcements)
                 for r in merged_closures(spark.createDataFrame(rows, schema)).collect())
    expected = []
    for pid in sorted({c[0] for c in closures}):
        spans = sorted({(s, s + dt.timedelta(days=n)) for p, s, n in closures if p == pid})
        merged = []
        for s, e in spans:
            if merged and s <= merged[-1][1] + dt.timedelta(days=1):
                merged[-1][1] = max(merged[-1][1], e)
                merged[-1][2] += 1
            else:
                merged.append([s, e, 1])
        expected += [(pid, s, e, n) for s, e, n in merged]
    assert got == sorted(expected)
