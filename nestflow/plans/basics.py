"""Single-operator jobs: each applies one building block of the curation to the whole feed.

They make every operator available on its own (reading JSON files, dropping
a nested column, labelling rows with a brand, turning empty arrays into
NULL, exploding one array, appending the province, counting rows, indexing
the service column, writing to a URI), so a data team can run, test and
time each step separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.postal import province_of
from nestflow.operators.nested import explode_arrays, nullify_empty
from nestflow.plans.publish import curated_flat, default_targets, latest_with_province, with_service_index
from nestflow.sinks.parquet import read_partitioned, write_partitioned
from nestflow.sources.json_feed import read_json
from nestflow.sources.schemas import check_brand, schema_for_brand
from nestflow.sources.tables import place_feed


def scan_json_declared(spark: SparkSession, json_dir: str) -> DataFrame:
    """JSON files read under the full declared record schema (absent fields NULL)."""
    return read_json(spark, json_dir, schema=schema_for_brand())


def scan_json_inferred(spark: SparkSession, json_dir: str) -> DataFrame:
    """JSON files read with a schema Spark infers from them."""
    return read_json(spark, json_dir)


def scan_json_brand(spark: SparkSession, json_dir: str, brand: str = "spar") -> DataFrame:
    """The files of one brand (name contains the code) read under that brand's own schema."""
    return read_json(spark, json_dir, schema=schema_for_brand(check_brand(brand)), name_contains=brand)


def scan_json_by_file_name(spark: SparkSession, json_dir: str, brand: str = "clp") -> DataFrame:
    """Only the files whose name contains ``brand``, under the full schema."""
    return read_json(spark, json_dir, schema=schema_for_brand(), name_contains=brand)


def drop_opening_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records without their opening hours, which also removes that column's row fan-out
    from any later flattening."""
    return place_feed(spark, tables_dir).drop("placeSearchOpeningHours")


def label_brand(spark: SparkSession, tables_dir: str, brand: str = "clp") -> DataFrame:
    """The records of one brand with the constant column ``brand_name`` appended."""
    check_brand(brand)
    return place_feed(spark, tables_dir).where(F.col("brand") == brand).withColumn("brand_name", F.lit(brand))


def closures_empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records with an empty ``temporaryClosures`` array turned into NULL."""
    return nullify_empty(place_feed(spark, tables_dir), ["temporaryClosures"])


def explode_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per handover service of each record, under the same column name; a NULL or
    empty array gives one NULL row."""
    return explode_arrays(place_feed(spark, tables_dir), ["handoverServices"])


def records_with_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with ``province`` appended (NULL when the postal code matches no range)."""
    feed = place_feed(spark, tables_dir)
    return feed.withColumn("province", province_of(F.col("address.postalcode")))


def curated_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of curated flat rows, as a one-row table."""
    return curated_flat(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


def index_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated flat rows with ``handoverServices_index`` from the vocabulary fitted on them."""
    return with_service_index(curated_flat(spark, tables_dir))


def write_state_to_uri(spark: SparkSession, tables_dir: str, uri: str | None = None) -> DataFrame:
    """Write the latest states, partitioned by province, to a file-system URI (such as
    ``s3a://`` or ``file://``); return them read back.  An empty URI is an error."""
    uri = uri if uri is not None else default_targets(spark, "uri-state")["remote"]
    rows = latest_with_province(spark, tables_dir)
    write_partitioned(rows, uri, "province")
    return read_partitioned(spark, uri, rows.schema, "province")
