"""A Gaussian naive Bayes classifier.

Merged flight data often lacks entire instruments. A missing channel contributes nothing to the
likelihood, so no imputation is needed. The model is stored as a small DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from airmerge.functions.sql import literal, aliased_columns, quoted
from airmerge.operators.reshape import to_long

# The model compiles to a single SQL expression, which limits the number of (label, channel) pairs.
MAX_MODEL_ROWS = 2000


def train_classifier(training_df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Compute ``n_examples``, ``mean`` and ``variance`` for each ``label`` and channel.

    Each label's variance is shrunk towards the overall variance with the weight of one example, so
    a sparse or constant channel cannot dominate. Channels that are constant across all examples get
    a null variance.
    """
    channel_window = "OVER (PARTITION BY channel)"
    sum_of_squares = "n * (variance + pow(mean - _mean, 2))"
    return (
        to_long(training_df, ["label"], channels, "channel")
        .groupBy("label", "channel")
        .agg(
            *aliased_columns(
                n_examples="count(*)",
                n="count(value)",
                mean="avg(value)",
                variance="var_pop(value)",
                _low="min(value)",
                _high="max(value)",
            )
        )
        .selectExpr(
            "*",
            f"try_divide(sum(n * mean) {channel_window}, sum(n) {channel_window}) AS _mean",
        )
        .selectExpr(
            "*",
            f"IF(min(_low) {channel_window} < max(_high) {channel_window},"
            f" try_divide(sum({sum_of_squares}) {channel_window}, sum(n) {channel_window}), NULL) AS _variance",
        )
        .selectExpr(
            "label",
            "channel",
            "n_examples",
            "coalesce(mean, _mean) AS mean",
            "(n * coalesce(variance, 0) + _variance) / (n + 1) AS variance",
        )
    )


def _log_likelihood(parameters: Sequence) -> str:
    terms = [literal(math.log(parameters[0].n_examples))]
    for row in parameters:
        if row.variance:
            deviation = f"({quoted(row.channel)} - {literal(row.mean)})"
            z_squared = f"{deviation} * {deviation} / {literal(row.variance)}"
            terms.append(
                f"coalesce(-({z_squared} + {literal(math.log(row.variance))}) / 2, 0D)"
            )
    return " + ".join(terms)


def classify(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most likely label as ``predicted``, which is null only if the model is empty."""
    parameters = sorted(
        model.head(MAX_MODEL_ROWS + 1), key=lambda row: (row.label, row.channel)
    )
    if len(parameters) > MAX_MODEL_ROWS:
        raise ValueError(
            f"a model can have at most {MAX_MODEL_ROWS} labels times channels"
        )
    scores = [
        f"named_struct('score', {_log_likelihood(list(label_params))}, 'label', {literal(label)})"
        for label, label_params in groupby(parameters, key=lambda row: row.label)
    ]
    best_label = (
        f"array_max(array({', '.join(scores)})).label" if scores else "string(NULL)"
    )
    return df.selectExpr("*", f"{best_label} AS predicted")


def accuracy_by_label(predictions: DataFrame) -> DataFrame:
    """Compute the row count, correct prediction count and accuracy for each true ``label``."""
    return (
        predictions.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            *aliased_columns(n_rows="count(*)", n_correct="count_if(predicted = label)")
        )
        .selectExpr("*", "n_correct / n_rows AS accuracy")
    )
