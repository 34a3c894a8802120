"""Unsupervised clustering of air masses, and supervised classification from crew labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from airmerge.functions.sql import literal, literals, aliased_columns
from airmerge.models.kmeans import fit_kmeans
from airmerge.models.naive_bayes import accuracy_by_label, classify, train_classifier
from airmerge.operators.execution import materialize
from airmerge.operators.intervals import assign_intervals
from airmerge.operators.joins import CLOCK_KEYS
from airmerge.plans.air_masses.stratosphere import stratospheric_flags
from airmerge.plans.campaign import Campaign
from airmerge.sources.output import OutputFolder
from airmerge.sources.tables import literal_table

log = logging.getLogger(__name__)

AIR_MASS_TYPES = 4
SCALED_CHANNELS = {"z_o3": "o3_teco", "z_rh": "rh_liq", "z_ch4": "ch4_drymole"}

CLASSIFIER_CHANNELS = (
    "alt_gin",
    "o3_teco",
    "rh_liq",
    "co2_drymole",
    "ch4_drymole",
    "org",
    "so4",
    "mass_bc_ugm3",
)

# Hold out entire flights to avoid data leakage: adjacent buckets in a flight are nearly identical.
HOLDOUT_SUFFIXES = ("2", "7")
LABEL_CELL_SECONDS = 600


def cluster_air_masses(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster the samples that have all three channels, and return the assignments and the model.

    The model has one row per cluster and channel: the channel's ``mean`` and ``sd`` over all
    samples, the cluster's ``z_mean``, and the centroid ``z_centre`` used for assignment.
    """
    channels = list(SCALED_CHANNELS.values())
    samples = materialize(samples.select(*CLOCK_KEYS, *channels).dropna())
    channel_stats = samples.selectExpr(
        *(
            f"struct(avg({c}), IF(min({c}) < max({c}), stddev_pop({c}), 0D))"
            for c in channels
        )
    ).head()
    z_scores = {
        z_column: f"({channel} - {literal(mean)}) / {literal(sd)}" if sd else "0D"
        for (z_column, channel), (mean, sd) in zip(
            SCALED_CHANNELS.items(), channel_stats
        )
    }
    features = samples.select(*CLOCK_KEYS, *aliased_columns(**z_scores))
    fit = fit_kmeans(features, list(z_scores), AIR_MASS_TYPES)
    model = literal_table(
        samples.sparkSession,
        (
            (
                cluster + 1,
                channel,
                *channel_stats[i],
                fit.means[cluster, i],
                fit.centres[cluster, i],
            )
            for cluster in range(len(fit.centres))
            for i, channel in enumerate(channels)
        ),
        "cluster_no INT, channel STRING, mean DOUBLE, sd DOUBLE, z_mean DOUBLE, z_centre DOUBLE",
    )
    return fit.assign(features, "cluster_no"), model


def air_mass_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the reported samples into four air mass types by ozone, humidity and methane.

    Clusters are numbered in ascending order of ozone. The scaling parameters and cluster means are
    saved as ``air_mass_types``.
    """
    clustered, model = cluster_air_masses(stratospheric_flags(spark, data_dir))
    OutputFolder(spark, output_dir).table("air_mass_types").replace(model)
    return clustered


def with_crew_labels(samples: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``held_out`` and ``label``, which is null if a sample has no labels or conflicting ones."""
    intervals = labels.select("flight_id", "start_ts", "end_ts", "air_mass").distinct()
    labelled = assign_intervals(
        samples,
        intervals,
        keys=["flight_id"],
        how="left",
        cell_seconds=LABEL_CELL_SECONDS,
    )
    return labelled.groupBy(*samples.columns).agg(
        *aliased_columns(
            label="IF(min(air_mass) = max(air_mass), min(air_mass), NULL)",
            held_out=f"right(flight_id, 1) IN ({literals(HOLDOUT_SUFFIXES)})",
        )
    )


def train_and_classify_air_masses(
    merged: DataFrame, labels: DataFrame, output: OutputFolder
) -> DataFrame:
    """Train on the labelled samples outside the holdout set, then classify every sample.

    The model is saved as ``air_mass_model`` and reloaded for inference. Its accuracy on the
    held-out flights is logged and saved as ``air_mass_accuracy``.
    """
    samples = materialize(
        with_crew_labels(merged.select(*CLOCK_KEYS, *CLASSIFIER_CHANNELS), labels)
    )
    training_set = samples.filter("label IS NOT NULL AND NOT held_out")
    model = output.table("air_mass_model").replace(
        train_classifier(training_set, CLASSIFIER_CHANNELS)
    )
    predictions = classify(samples, model).select(
        *CLOCK_KEYS, "label", "held_out", "predicted"
    )

    accuracy = accuracy_by_label(predictions.filter("held_out"))
    saved_accuracy = output.table("air_mass_accuracy").replace(accuracy)
    if log.isEnabledFor(logging.INFO):
        for row in saved_accuracy.toLocalIterator():
            log.info(
                "held-out %s: %d of %d correct", row.label, row.n_correct, row.n_rows
            )
    return predictions


def air_mass_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    particle_dir: str | None = None,
) -> DataFrame:
    """Classify all samples as background, smoke or stratospheric air using sparse crew labels."""
    campaign = Campaign(spark, data_dir, particle_dir)
    labels = campaign.archive.table("air_mass_labels")
    return train_and_classify_air_masses(
        campaign.merged, labels, OutputFolder(spark, output_dir)
    )
