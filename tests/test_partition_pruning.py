"""Reading a province-partitioned publication back prunes partitions on a province filter."""

from __future__ import annotations

from pyspark.sql import functions as F

from nestflow.plans import publish


def test_province_filter_prunes_partitions(spark, sf0001, tmp_path):
    target = str(tmp_path / "state")
    back = publish.write_partitioned_by_province(spark, sf0001, target)
    chosen = back.where(F.col("province") == "Luik")
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    partition_filters = scan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    data_filters = scan.split("DataFilters: [", 1)[1].split("]", 1)[0]
    assert "Luik" in partition_filters and "province" not in data_filters
    assert chosen.count() == back.where("province = 'Luik'").count() > 0
