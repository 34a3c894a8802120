"""Tests for the report's raw table scans."""

from airmerge.plans.campaign import Campaign
from airmerge.plans.report.run import FLIGHT_REPORTS
from tests.support import assert_matches_statement


def test_lod_comparison_computes_ticks_only_near_segments(
    spark, awkward_dir, monkeypatch
):
    campaign = Campaign(spark, awkward_dir)
    track = campaign.track(campaign.merged)
    monkeypatch.delattr(Campaign, "ticks")
    del campaign.ticks
    actual = FLIGHT_REPORTS["lod_comparison"](campaign, track)
    assert_matches_statement(actual, "lod_comparison", awkward_dir)
