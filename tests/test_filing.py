"""Tests for writing a table partitioned by flight group with adaptive query execution (AQE)."""

from pyspark.sql import functions as F

from airmerge.sources.output import OutputFolder


def test_write_computes_rows_once_and_splits_skewed_partition(spark, tmp_path):
    session = spark.newSession()
    udf_calls = spark.sparkContext.accumulator(0)
    session.conf.set("spark.sql.adaptive.enabled", "true")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")

    @F.udf("string")
    def assign_flight_id(row_id):
        udf_calls.add(1)
        return "k000001" if row_id % 100 else "k000201"

    skewed_df = session.range(0, 6000, 1, 3).select(
        assign_flight_id("id").alias("flight_id"), F.timestamp_seconds("id").alias("ts")
    )
    table = OutputFolder(session, str(tmp_path)).table("rows")
    assert table.replace_by_flight(skewed_df).distinct().count() == 6000
    assert udf_calls.value == 6000
    assert table.read_flight("k000201").count() == 60
    assert len(list(tmp_path.glob("rows/*/flight_group=k0000xx/*.parquet"))) > 1
