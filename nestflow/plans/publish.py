"""Curation and publication jobs: the curated flat table, the current-state table,
address encryption and partitioned Parquet targets."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.postal import PROVINCE_RANGES, province_of
from nestflow.operators.crypto import current_key, decrypt_columns, encrypt_columns, key_by_id, reencrypt_columns
from nestflow.operators.encoding import fit_vocabulary, index_column
from nestflow.operators.latest import latest_filled, latest_place_rows
from nestflow.operators.nested import expand_structs, flatten
from nestflow.runtime import cut_lineage, local_path, new_work_dir
from nestflow.sinks.parquet import publish, read_partitioned, write_partitioned
from nestflow.sources.json_feed import parse_lines
from nestflow.sources.schemas import RECORD_FIELDS
from nestflow.sources.tables import cipher_keys, feed_lines, place_feed

#: Every value the province column can take, NULL (unmatched) included.
PROVINCE_VALUES = tuple(dict.fromkeys(label for _, _, label in PROVINCE_RANGES)) + (None,)

ADDRESS_SECRETS = ("address_streetName", "address_houseNumber")


def default_targets(spark: SparkSession, purpose: str) -> dict[str, str]:
    """A local folder and a URI-addressed folder under a new work folder.

    Deployments pass real targets (such as an ``s3a://`` URI) instead.
    """
    base = new_work_dir(spark, purpose)
    remote = "file://" + base if local_path(base) == base else base
    return {"local": f"{base}/local", "remote": f"{remote}/remote"}


# ---------------------------------------------------------------- current state

def latest_with_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest record of every place with ``province`` appended."""
    rows = latest_place_rows(place_feed(spark, tables_dir))
    return rows.withColumn("province", province_of(F.col("address.postalcode")))


def write_partitioned_by_province(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the latest place states partitioned by province, replacing the target; return it read back."""
    target = target or default_targets(spark, "state")["local"]
    rows = latest_with_province(spark, tables_dir)
    write_partitioned(rows, target, "province")
    return read_partitioned(spark, target, rows.schema, "province")


def publish_two_sinks(spark: SparkSession, tables_dir: str, targets: dict[str, str] | None = None) -> DataFrame:
    """Publish the latest states to a local and a remote target (computed once); return both
    read back, tagged by sink."""
    targets = targets or default_targets(spark, "two-sinks")
    rows = latest_with_province(spark, tables_dir)
    publish(rows, targets, "province")
    back = [read_partitioned(spark, uri, rows.schema, "province").withColumn("sink", F.lit(tag))
            for tag, uri in targets.items()]
    out = back[0]
    for b in back[1:]:
        out = out.unionByName(b)
    return out


# ---------------------------------------------------------------- curated flat table

def curated_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines without opening hours, fully flattened, with ``province``."""
    records = parse_lines(feed_lines(spark, tables_dir)).select(*RECORD_FIELDS)
    flat = flatten(records, keep=("sellingPartners",), drop=("placeSearchOpeningHours",))
    return flat.withColumn("province", province_of(F.col("address_postalcode")))


def with_service_index(flat: DataFrame) -> DataFrame:
    """Append ``handoverServices_index`` from the vocabulary fitted on these same rows.

    The vocabulary is written first, so the planner knows how small it is and leaves the rows in place.
    """
    return index_column(flat, "handoverServices", cut_lineage(fit_vocabulary(flat, "handoverServices"), "vocabulary"))


def curated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated flat rows before encryption: parsed lines without opening hours, fully
    flattened, with ``province`` and ``handoverServices_index``."""
    return with_service_index(curated_flat(spark, tables_dir))


def curate(spark: SparkSession, tables_dir: str, targets: dict[str, str]):
    """Build, encrypt and publish the curated table; returns ``(schema, reports)``.

    The flat rows feed both the vocabulary fit and the indexed output, so
    they are kept for the duration of the publication instead of parsing the
    lines twice (lost blocks are recomputed from lineage), then released.
    """
    flat = curated_flat(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = with_service_index(flat)
        sealed = encrypt_columns(rows, ADDRESS_SECRETS, current_key(cipher_keys(spark, tables_dir)))
        reports = publish(sealed, targets, "province", count_values=PROVINCE_VALUES)
    finally:
        flat.unpersist()
    return sealed.schema, reports


def curate_all_brands(spark: SparkSession, tables_dir: str, targets: dict[str, str] | None = None) -> DataFrame:
    """Curate all feeds into the flat table and publish it to two targets; return the local
    target read back in the published column order."""
    targets = targets or default_targets(spark, "curated")
    schema, _ = curate(spark, tables_dir, targets)
    first = next(iter(targets.values()))
    return read_partitioned(spark, first, schema, "province").select(*schema.fieldNames())


def curated_row_audit(spark: SparkSession, tables_dir: str, targets: dict[str, str] | None = None) -> DataFrame:
    """Rows written per province partition by the curated publication, counted during the write."""
    targets = targets or default_targets(spark, "curated-audit")
    _, reports = curate(spark, tables_dir, targets)
    first = reports[next(iter(targets))]
    rows = [(province, int(n)) for province, n in first.by_value.items()]
    return spark.createDataFrame(rows, "province string, rows_written bigint")


# ---------------------------------------------------------------- master records

def master_places(feed: DataFrame) -> DataFrame:
    """One record per place from its whole history, so that gaps in the latest pull lose nothing.

    Each column holds the last value that was filled, whichever pull it came from.
    ``last_seen`` is the latest pull with the place.  Opening hours are left out.
    """
    fields = [c for c in RECORD_FIELDS if c != "placeSearchOpeningHours"]
    records = expand_structs(feed.select(*fields, "brand", "pulled_at", "ingested_at"))
    master = latest_filled(records, ["placeId"], ["pulled_at", "ingested_at"]).drop("ingested_at")
    return master.withColumnRenamed("pulled_at", "last_seen").withColumn("province", province_of(F.col("address_postalcode")))


def publish_master_places(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the master records, partitioned by province and with street and house number as
    tokens, in place of what ``target`` held; return them read back."""
    target = target or default_targets(spark, "master-places")["local"]
    master = master_places(place_feed(spark, tables_dir))
    sealed = encrypt_columns(master, ADDRESS_SECRETS, current_key(cipher_keys(spark, tables_dir)))
    write_partitioned(sealed, target, "province")
    return read_partitioned(spark, target, sealed.schema, "province")


# ---------------------------------------------------------------- address tokens

def address_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``placeId, brand, pulled_at`` and the two address secrets of every feed row."""
    return place_feed(spark, tables_dir).select(
        "placeId", "brand", "pulled_at", F.col("address.streetName").alias("address_streetName"),
        F.col("address.houseNumber").alias("address_houseNumber"))


def encrypt_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with street name and house number replaced by tokens under the current key."""
    keys = cipher_keys(spark, tables_dir)
    return encrypt_columns(address_rows(spark, tables_dir), ADDRESS_SECRETS, current_key(keys))


def encrypt_address_with_key(spark: SparkSession, tables_dir: str, key_id: int) -> DataFrame:
    """As ``encrypt_address`` but under the key ``key_id`` (for example a retired one)."""
    keys = cipher_keys(spark, tables_dir)
    return encrypt_columns(address_rows(spark, tables_dir), ADDRESS_SECRETS, key_by_id(keys, key_id))


def decrypt_address(tokens: DataFrame, keys: DataFrame) -> DataFrame:
    """Verify and decrypt the address tokens under the current key; a bad token fails the job."""
    return decrypt_columns(tokens, ADDRESS_SECRETS, current_key(keys))


def rotate_address_key(tokens: DataFrame, keys: DataFrame, old_key_id: int) -> DataFrame:
    """Re-encrypt address tokens from key ``old_key_id`` to the current key."""
    return reencrypt_columns(tokens, ADDRESS_SECRETS, key_by_id(keys, old_key_id), current_key(keys))
