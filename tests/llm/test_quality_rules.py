import math
import random
from collections import Counter

import numpy as np
import pytest

from airmerge.llm.isolation_forest import IsolationForest
from airmerge.llm.labels import find_best_threshold
from airmerge.llm.quality_rules import (
    QualityRules,
    fit_quality_rules,
    with_rule_statistics,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_survive,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_statistics_match_reference_implementation(table):
    rng, alphabet = random.Random(0), [*"aabé😀#|\xa0\x1c    \n\n\r\v"]
    texts = ["".join(rng.choices(alphabet, k=3 * size)) for size in range(150)]
    numbers = [str(number) for number in range(75)]
    boundary_cases = [
        numbers[:49],
        numbers[:50],
        numbers + numbers[:25],
        numbers[:74] + numbers[:25],
    ]
    texts += [
        None,
        "a a a a",
        "a a a a",
        generate_prose(0, 500_000),
        *map(" ".join, boundary_cases),
    ]
    actual = with_rule_statistics(table(DOCUMENT_SCHEMA, list(enumerate(texts)))).drop(
        "text", "n_letters", "n_capitals", "n_stops", "n_lines"
    )
    expected = [
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert_rows(actual, expected)


def test_outliers_get_higher_anomaly_scores():
    points = np.random.default_rng(0).normal(size=(500, 2))
    centre_score, edge_score, outlier_score = IsolationForest.grow(points).scores(
        np.array([[0, 0], [2, 0], [6, 6]])
    )
    assert centre_score < 0.45 < edge_score < 0.65 < outlier_score
    assert np.allclose(IsolationForest.grow(np.ones((9, 2))).scores(points), 0.5)


def test_scores_match_recursive_tree_traversal():
    points = np.random.default_rng(1).integers(5, size=(40, 3)).astype(float)
    forest = IsolationForest.grow(points, n_trees=7)

    def average_path_length(size):
        return 2 * sum(1 / n for n in range(1, size)) - 2 * (size - 1) / size

    def path_length(tree, point, node=1, node_points=points):
        feature = forest.features[tree, node]
        split = forest.splits[tree, node]
        if split == math.inf:
            return average_path_length(len(node_points))
        is_right = point[feature] > split
        return 1 + path_length(
            tree,
            point,
            2 * node + is_right,
            node_points[(node_points[:, feature] > split) == is_right],
        )

    test_points = np.vstack([points, points * 3 - 4])
    mean_lengths = [
        np.mean([path_length(tree, point) for tree in range(7)])
        for point in test_points
    ]
    assert forest.scores(test_points) == pytest.approx(
        [2 ** (-mean / average_path_length(40)) for mean in mean_lengths]
    )


def test_threshold_minimises_errors_prefers_highest_and_is_inclusive(table):
    labelled = [
        (float(score), label == "+") for score, label in enumerate("++-+-+---+--")
    ] * 2
    thresholds = [score + 0.5 for score, _ in labelled]
    best = min(
        thresholds,
        key=lambda threshold: (
            sum((score <= threshold) != is_good for score, is_good in labelled),
            -threshold,
        ),
    )
    assert (
        find_best_threshold(table("score DOUBLE, good BOOLEAN", labelled), "score")
        == best
        == 5.5
    )

    statistics = with_rule_statistics(
        table(DOCUMENT_SCHEMA, [(1, generate_prose(1, 60))])
    )
    untrained_forest = IsolationForest.grow([])
    kept_flags = [
        QualityRules(untrained_forest, threshold).judge(statistics).first().kept
        for threshold in (0.5, 0.499)
    ]
    assert kept_flags == [True, False]


def test_calibrated_forest_rejects_unlabelled_low_quality_documents(table):
    # The low-quality documents are deliberately corrupted prose.
    def make_text(number):
        return generate_prose(number, 120).replace(
            " ", {0: "### ", 1: " | "}.get(number % 19, " ")
        )

    rows = [(number, make_text(number)) for number in range(400)] + [
        (None, make_text(2)),
        (400, None),
    ]
    labels = [(number, int(number % 19 > 1)) for number in range(200)]
    labels += [(0, 1), (2, None), (None, 0), (3, 1)]
    statistics = with_rule_statistics(
        with_clashing_columns(table(DOCUMENT_SCHEMA, rows), "good", "kept")
    )
    predictions = (
        fit_quality_rules(statistics, table(LABEL_SCHEMA, labels))
        .judge(statistics)
        .collect()
    )
    assert_clashing_columns_survive(predictions)
    rejected_ids = {row.doc_id for row in predictions if not row.kept}
    assert rejected_ids == {number for number in range(401) if number % 19 < 2}
    assert sum(row.base_failed for row in predictions) < 25


def test_only_base_rules_apply_without_labels(table):
    for rows, expected_kept in [
        ([], []),
        ([(1, generate_prose(1, 60)), (2, "short")], [True, False]),
    ]:
        statistics = with_rule_statistics(table(DOCUMENT_SCHEMA, rows))
        predictions = fit_quality_rules(statistics, table(LABEL_SCHEMA, [])).judge(
            statistics
        )
        assert [row.kept for row in predictions.collect()] == expected_kept
