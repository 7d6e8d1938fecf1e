"""Publication, curation and address-token jobs."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from nestflow.operators.crypto import current_key, decrypt_columns
from nestflow.plans import publish as pub
from nestflow.sinks.parquet import PublishError, publish, write_partitioned
from nestflow.sources.tables import cipher_keys


def token_length(nbytes: int) -> int:
    return 4 * math.ceil((57 + 16 * (nbytes // 16 + 1)) / 3)


def test_write_partitioned_replaces_and_reads_back(spark, sf001, tmp_path):
    target = str(tmp_path / "state" / "nested")
    back = pub.write_partitioned_by_province(spark, sf001, target)
    rows = pub.latest_with_province(spark, sf001)
    assert back.columns == rows.columns and back.schema["province"].dataType.simpleString() == "string"
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert back.where("province is null").count() > 0
    assert os.path.isdir(os.path.join(target, "province=__HIVE_DEFAULT_PARTITION__"))
    fewer = rows.where(F.col("province") == "Luik")
    write_partitioned(fewer, target, "province")
    parts = sorted(p for p in os.listdir(target) if p.startswith("province="))
    assert parts == ["province=Luik"]
    with pytest.raises(ValueError):
        write_partitioned(fewer, "  ", "province")


def test_publish_two_sinks_identical(spark, sf001):
    out = pub.publish_two_sinks(spark, sf001)
    local = out.where("sink = 'local'").drop("sink")
    remote = out.where("sink = 'remote'").drop("sink")
    assert local.count() == remote.count() == pub.latest_with_province(spark, sf001).count()
    assert local.exceptAll(remote).count() == 0


def test_publish_tries_every_target(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, province string")
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("a file where a folder should be")
    good = str(tmp_path / "good")
    with pytest.raises(PublishError) as err:
        publish(df, {"first": str(blocker) + "/x", "second": good}, "province")
    assert err.value.outcomes["second"] == "written" and err.value.outcomes["first"].startswith("failed")
    assert spark.read.parquet(good).count() == 2


def test_encrypt_address_tokens(spark, sf0001):
    tokens = pub.encrypt_address(spark, sf0001)
    plain = pub.address_rows(spark, sf0001)
    assert tokens.columns == ["placeId", "brand", "pulled_at", "address_streetName", "address_houseNumber"]
    both = tokens.select(F.col("address_streetName").alias("tok")).collect()
    src = plain.select(F.col("address_streetName").alias("s")).collect()
    assert len(both) == len(src)
    lengths = sorted((len(t.tok) if t.tok else None) for t in both if t.tok)
    expect = sorted(token_length(len(s.s.encode())) for s in src if s.s is not None)
    assert lengths == expect
    assert all(t.tok.startswith("gAAAAA") for t in both if t.tok)
    assert sum(t.tok is None for t in both) == sum(s.s is None for s in src)
    keys = cipher_keys(spark, sf0001)
    back = decrypt_columns(tokens, ["address_streetName", "address_houseNumber"], current_key(keys))
    pairs = back.select("address_streetName", "address_houseNumber").exceptAll(
        plain.select("address_streetName", "address_houseNumber"))
    assert pairs.count() == 0
    text = tokens._jdf.queryExecution().toString()
    key = keys.where("retired_at is null").first().key
    assert key not in text


def test_rotate_and_tamper(spark, sf0001):
    keys = cipher_keys(spark, sf0001)
    old = pub.encrypt_address_with_key(spark, sf0001, 3).cache()
    rotated = pub.rotate_address_key(old, keys, 3).cache()
    plain = pub.address_rows(spark, sf0001)
    back = pub.decrypt_address(rotated, keys)
    assert back.exceptAll(plain).count() == 0
    with pytest.raises(Exception):
        pub.rotate_address_key(rotated, keys, 3).collect()
    # Deliberately corrupted tokens, made up for the test.
    tok = F.col("address_streetName")
    flipped = F.when(F.substring(tok, 30, 1) == "A", F.lit("B")).otherwise(F.lit("A"))
    tampered = rotated.withColumn("address_streetName",
                                  F.concat(F.substring(tok, 1, 29), flipped, F.expr("substring(address_streetName, 31)")))
    with pytest.raises(Exception):
        pub.decrypt_address(tampered, keys).collect()
    truncated = rotated.withColumn("address_streetName", F.expr("substring(address_streetName, 1, 80)"))
    with pytest.raises(Exception):
        pub.decrypt_address(truncated, keys).collect()
    with pytest.raises(Exception):
        pub.decrypt_address(rotated.withColumn("address_houseNumber", F.lit("not a token")), keys).collect()


def test_tokens_are_decoded_and_decrypted_once(spark, sf0001):
    keys = cipher_keys(spark, sf0001)
    tokens = spark.createDataFrame([(None, None)], "address_streetName string, address_houseNumber string")
    plan = pub.rotate_address_key(tokens, keys, 3)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"unbase64\([^#]*address_", plan)) == 2
    assert len(re.findall("aesDecrypt", plan)) == 2


def test_curate_all_brands(spark, sf0001):
    out = pub.curate_all_brands(spark, sf0001)
    assert out.columns[-2:] == ["province", "handoverServices_index"] and len(out.columns) == 26
    keys = cipher_keys(spark, sf0001)
    plain = pub.curated_rows(spark, sf0001)
    dec = decrypt_columns(out, list(pub.ADDRESS_SECRETS), current_key(keys))
    assert dec.count() == plain.count()
    assert dec.exceptAll(plain.select(*dec.columns)).count() == 0


def test_curated_row_audit_matches_read_back(spark, sf0001):
    audit = {r.province: r.rows_written for r in pub.curated_row_audit(spark, sf0001).collect()}
    counts = {r.province: r["count"] for r in pub.curated_rows(spark, sf0001).groupBy("province").count().collect()}
    assert audit == counts
