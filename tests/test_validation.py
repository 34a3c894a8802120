"""Tests for validating raw readings, with and without heavy duplication."""

import pytest

from airmerge import jobs
from airmerge.plans.archive import readings
from airmerge.plans.campaign import Campaign
from tests.support import assert_matches_statement


def test_readings_are_shuffled_once_into_bounded_partitions(
    spark, awkward_dir, capsys, monkeypatch
):
    monkeypatch.setattr(readings, "SORTED_ROWS_PER_TASK", 10, raising=False)
    campaign = Campaign(spark, awkward_dir)
    readings_df = readings.long_readings(campaign.archive)
    readings.validate_readings(readings_df, campaign.manifest).explain()
    [shuffle] = (
        line for line in capsys.readouterr().out.splitlines() if "- Exchange" in line
    )
    assert f", {readings_df.count() // 10}), " in shuffle


@pytest.mark.parametrize("listed", [0, 2000])
def test_skewed_minutes_do_not_change_validation_results(
    spark, awkward_dir, monkeypatch, listed
):
    monkeypatch.setattr(readings, "CROWDED_MINUTE_ROWS", 5)
    monkeypatch.setattr(readings, "MAX_CROWDED_MINUTES", listed)
    job_name = "readings_validation"
    assert_matches_statement(
        jobs.readings_validation(spark, awkward_dir), job_name, awkward_dir
    )
