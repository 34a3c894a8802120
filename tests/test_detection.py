"""Tests for how ticks are partitioned across tasks when computing detection summaries."""

import re

from airmerge import jobs
from airmerge.plans.campaign import Campaign
from airmerge.plans.nox import detection
from tests.support import assert_matches_statement


def assert_summed_in_tasks_of_bounded_size(
    job_name, spark, data_dir, capsys, monkeypatch
):
    monkeypatch.setattr(detection, "READINGS_PER_TASK", 5, raising=False)
    n_tasks = Campaign(spark, data_dir).readings("nox_readings").count() // 5
    result_df = getattr(jobs, job_name)(spark, data_dir)
    result_df.explain()
    shuffle_partitions = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ", capsys.readouterr().out
    )
    assert n_tasks > 3 and shuffle_partitions == ["3", str(n_tasks), "3"]
    assert_matches_statement(result_df, job_name, data_dir)


def test_quality_levels_task_count_scales_with_readings(
    spark, awkward_dir, capsys, monkeypatch
):
    job_name = "nox_quality_levels"
    assert_summed_in_tasks_of_bounded_size(
        job_name, spark, awkward_dir, capsys, monkeypatch
    )


def test_all_averaging_periods_share_one_shuffle(
    spark, awkward_dir, capsys, monkeypatch
):
    assert_summed_in_tasks_of_bounded_size(
        "lod_recovery", spark, awkward_dir, capsys, monkeypatch
    )
