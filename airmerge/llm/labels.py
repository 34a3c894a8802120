"""Aggregate human document labels and calibrate thresholds against them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from airmerge.functions.sql import aliased_columns


def aggregate_labels(labels: DataFrame) -> DataFrame:
    """Aggregate labels into ``good`` and ``toxic`` flags per ``doc_id``, each null if unlabelled.

    ``labels`` has ``doc_id``, a 0/1 ``quality`` and optionally a 0/1 ``toxic`` column. Conflicts
    resolve to the worse label.
    """
    toxic_expr = "toxic" if "toxic" in labels.columns else "int(NULL)"
    return (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(good="min(quality) = 1", toxic=f"max({toxic_expr}) = 1"))
    )


def find_best_threshold(labelled: DataFrame, score_expr: str) -> float:
    """Return the upper threshold on ``score_expr`` that minimizes errors against ``good``.

    Higher scores are worse. The threshold is the midpoint between two observed values. Ties resolve
    to the most permissive threshold, which is infinity if rejecting rows does not reduce errors.
    One row per distinct value is collected to the driver, so ``score_expr`` must be rounded to
    keep its cardinality bounded.
    """
    gains = labelled.groupBy(*aliased_columns(badness=score_expr)).agg(
        *aliased_columns(gain="sum(IF(good, 1, -1))")
    )
    values, gain = np.array(sorted(gains.collect()), float).reshape(-1, 2).T
    if not len(values):
        return math.inf
    best_index = len(values) - 1 - gain.cumsum()[::-1].argmax()
    return float(np.append(values, math.inf)[best_index : best_index + 2].mean())
