"""Tests for behaviour at scale: query plan shapes and the code paths used above size thresholds."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airmerge import jobs
from airmerge.instruments.manifest import Manifest
from airmerge.operators import joins
from airmerge.operators.bloom import BloomFilter
from airmerge.operators.joins import build_key_filter
from airmerge.plans.archive.readings import validate_readings, long_readings
from airmerge.plans.campaign import Campaign
from airmerge.session import get_checkpoint_dir
from airmerge.sources import archive
from tests.support import assert_matches_statement, assert_rows, at, data_folder


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Make every table exceed the size thresholds, including Spark's auto-broadcast threshold."""
    monkeypatch.setattr(archive, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(archive, "BROADCAST_TABLE_ROWS", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plan(spark, awkward_dir, capsys, monkeypatch):
    """Return a function that captures a job's query plan at each checkpoint and at the end."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_job(name, mode="simple"):
        def explain_and_checkpoint(df):
            df.explain(mode)
            return original_checkpoint(df)

        monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
        getattr(jobs, name)(spark, awkward_dir).explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain_job


@pytest.mark.parametrize(
    "name",
    ["campaign_merge", "region_visits", "flight_relabel_audit", "readings_validation"],
)
def test_results_are_the_same_without_broadcasts(spark, awkward_dir, as_if_large, name):
    assert_matches_statement(getattr(jobs, name)(spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "level_legs",
        "region_visits",
        "tracks_by_altitude",
        "channel_dropouts",
        "nox_geolocate",
        "nox_despike",
        "nox_excerpts",
        "exhaust_emission_ratios",
        "smoke_plumes",
        "canister_native_means",
    ],
)
def test_large_plans_have_no_broadcast_nested_loop_or_whole_flight_window(
    plan, as_if_large, name
):
    plan_text = plan(name)
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|BatchEvalPython", plan_text
    )
    for window_spec in re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", plan_text
    ):
        assert re.search("_chunk|_lane|_cell", window_spec)


@pytest.mark.parametrize("name", ["core_resample", "nox_resample", "gas_resample"])
def test_raw_readings_are_shuffled_once_before_aggregation(plan, as_if_large, name):
    plan_above_scan = plan(name).split("== Physical Plan ==")[-1].split("FileScan")[0]
    assert plan_above_scan.rpartition("HashAggregate")[2].count("Exchange") == 1


@pytest.mark.parametrize("blocks, passing", [(10_000, 0.003), (150, 0.4), (10, 1)])
def test_size_limited_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, blocks, passing
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", blocks)
    filtered_df = BloomFilter(spark.range(0, 200_000, 10), "id").screen(
        spark.range(200_000)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).head()
    assert true_positives == 20_000 and false_positives <= passing * 180_000


@pytest.mark.parametrize("name", ["core_resample", "gas_resample"])
def test_superseded_readings_are_dropped_before_the_shuffle(
    spark, awkward_dir, plan, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    plan_above_scan = plan(name).split("== Physical Plan ==")[-1].split("FileScan")[0]
    assert (
        "BroadcastHashJoin [pmod(xxhash64(" in plan_above_scan.rpartition("Exchange")[2]
    )
    assert_matches_statement(getattr(jobs, name)(spark, awkward_dir), name, awkward_dir)


def test_run_numbering_shuffles_rows_once(plan):
    *_, rows_plan, summary_plan, final_plan = plan("stratospheric_episodes").split(
        "== Physical Plan =="
    )
    assert rows_plan.count("Exchange hashpartitioning(_key, _chunk") == 1
    assert summary_plan.count("Exchange") == 1 and "Filter _tail" in summary_plan
    assert (
        "Exchange hashpartitioning" not in final_plan.partition("BroadcastHashJoin")[2]
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("level_legs", 7),
        ("report_base", 3),
        ("flight_statistics", 4),
        ("channel_dropouts", 3),
    ],
)
def test_only_chunk_boundaries_are_reshuffled(
    spark, awkward_dir, capsys, name, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "true")
    result_df = getattr(jobs, name)(session, awkward_dir)
    result_df.collect()
    result_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange .*hashpartitioning\(.*_chunk", executed_plan)
    assert executed_plan.count("- Exchange ") == shuffles


def test_reading_validation_uses_one_salted_join(
    spark, awkward_dir, as_if_large, capsys
):
    campaign = Campaign(spark, awkward_dir)
    validate_readings(long_readings(campaign.archive), campaign.manifest).explain()
    assert len(re.findall("Join .*_salt", capsys.readouterr().out)) == 1


def test_flight_times_are_joined_without_a_shuffle(plan):
    assert (
        "Exchange hash" not in plan("particle_series").split("== Physical Plan ==")[-1]
    )


@pytest.mark.parametrize(
    "name", ["canister_merge", "region_altitude_density", "level_legs"]
)
def test_results_are_the_same_with_aqe_and_whole_stage_codegen(spark, name):
    session = spark.newSession()
    data_dir = data_folder("sf0.01")
    session.conf.set("spark.sql.adaptive.enabled", "true")
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    assert_matches_statement(getattr(jobs, name)(session, data_dir), name, data_dir)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    scan = plan("nox_despike", "formatted").split("nox_readings.parquet")[1]
    assert "In(name, [no2_flag,no2_mr,no_flag,no_mr])" in scan.splitlines()[1]
    assert "content" not in plan("particle_file_catalog")


def test_small_flight_filter_is_pushed_down(spark, awkward_dir, table, capsys):
    campaign = Campaign(spark, awkward_dir)
    flight_filter = build_key_filter(table("flight_id STRING", [("n1",)]), "flight_id")
    filtered_manifest = Manifest(
        campaign.files, flight_filter(campaign.manifest.flights)
    )
    campaign.using(manifest=filtered_manifest).core.explain("formatted")
    scan = capsys.readouterr().out.split("core_readings.parquet")[1]
    assert "EqualTo(flight_id,n1)" in scan.splitlines()[1]


def test_unused_level_flags_are_pruned_from_plan(plan):
    plan_text = plan("nox_detection_series")
    assert "Window" not in plan_text and "lat_gin" not in plan_text


def test_validation_preserves_row_count_with_many_duplicates(spark, awkward_dir):
    columns = (
        "1L file_id",
        "'a1' flight_id",
        "'core_readings' source",
        "'x' name",
        "1D value",
    )
    readings_df = (
        spark.range(25_001).selectExpr(*columns).withColumn("ts", F.lit(at(36000)))
    )
    validated_df = validate_readings(readings_df, Campaign(spark, awkward_dir).manifest)
    assert_rows(
        validated_df.groupBy("outcome").count(), [("accepted", 1), ("repeat", 25_000)]
    )


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_key_filter_uses_broadcast_above_in_list_limit(spark, capsys):
    filtered_df = build_key_filter(spark.range(0, 100, 10), "id", max_listed=3)(
        spark.range(100)
    )
    filtered_df.explain()
    assert "- Exchange" not in capsys.readouterr().out
    assert_rows(filtered_df, [(key,) for key in range(0, 100, 10)])
