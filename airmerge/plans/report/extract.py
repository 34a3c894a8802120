"""Extract individual tables from the saved merge for users without access to the raw readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.clock import as_utc
from airmerge.operators.reshape import select_columns
from airmerge.plans.campaign import Campaign
from airmerge.plans.merge.stages import MANIFEST, MERGE, CampaignRun, stages_up_to
from airmerge.plans.report.run import (
    EXTRA_REPORT_STAGES,
    REPORTS,
    build_report_from_saved,
)
from airmerge.sources.output import OutputFolder

SERVED_REPORTS = tuple(
    name for name in REPORTS if MANIFEST not in EXTRA_REPORT_STAGES.get(name, ())
)


@dataclass(frozen=True)
class ChannelRequest:
    """Column selection (see ``select_columns``) and row filters for the saved table.

    Setting ``flight`` reads only that flight's partition. Both bounds of ``period`` are inclusive.
    """

    names: Sequence[str] = ()
    containing: Sequence[str] = ()
    without: Sequence[str] = ()
    not_containing: Sequence[str] = ()
    flight: str | None = None
    period: Sequence[datetime] | None = None


NITROGEN_AND_CO2 = ChannelRequest(
    names=("flight_id", "ts", "alt_gin"),
    containing=("no", "no2", "CO2"),
    without=("date", "co2_bias", "co2_uncert"),
    not_containing=("flag",),
)


def extract_saved_data(
    spark: SparkSession, data_dir: str, output_dir: str, request: ChannelRequest | str
) -> DataFrame:
    """Return selected channels of the merge saved in ``output_dir``, or one of ``SERVED_REPORTS``.

    Nothing is rebuilt. ``data_dir`` only needs ``flight_list``, used to exclude test flights unless
    they are requested by name, and ``region_vertices`` for the regional reports.
    """
    run = CampaignRun(Campaign(spark, data_dir), OutputFolder(spark, output_dir))
    if isinstance(request, ChannelRequest):
        table = run.output.table(MERGE.name)
        if request.flight is None:
            df = run.campaign.reported(table.read())
        else:
            df = table.read_flight(request.flight)
        if request.period is not None:
            df = df.filter(df.ts.between(*map(as_utc, request.period)))
        column_filters = (
            request.names,
            request.containing,
            request.without,
            request.not_containing,
        )
        return select_columns(df, *column_filters)
    if request not in SERVED_REPORTS:
        raise ValueError(f"the saved merges give only {', '.join(SERVED_REPORTS)}")
    return build_report_from_saved(run, request)


def saved_merge_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
    request: ChannelRequest | str = NITROGEN_AND_CO2,
) -> DataFrame:
    """Build the merge if missing or stale, then extract ``request`` (default: nitrogen and CO2)."""
    output = OutputFolder(spark, output_dir)
    run = CampaignRun(Campaign(spark, data_dir, particle_dir), output)
    run.build_stages(stages_up_to(MERGE.name))
    return extract_saved_data(spark, data_dir, output.location.path, request)
