import math

import pytest

from airmerge.operators import joins, resample, reshape
from tests.support import assert_rows, at

NAN = float("nan")


def test_select_columns_filters_by_name(table):
    df = table("seconds INT, org_k1 INT, no_mr INT, no_flag INT", [])
    selected_df = reshape.select_columns(
        df, ["seconds"], ["no_"], without=["no_flag", "absent"]
    )
    assert selected_df.columns == ["seconds", "no_mr"]


def test_to_long_and_to_wide_round_trip(table):
    wide_df = table("id INT, a DOUBLE, b DOUBLE", [(1, 2.0, None), (2, None, None)])
    long_df = reshape.to_long(wide_df, ["id"], ["a", "b"])
    assert_rows(
        long_df, [(1, "a", 2.0), (1, "b", None), (2, "a", None), (2, "b", None)]
    )
    assert_rows(reshape.to_wide(long_df, ["id"], ["a", "b"]), wide_df)


def test_compound_columns_unpivot_and_pivot_round_trip(table):
    wide_df = table(
        "id INT, no_mr INT, no2_mr INT, no_u INT, no2_u INT", [(1, 10, 20, None, 2)]
    )
    pivot_args = ("species", ["no", "no2"], {"mr": "{0}_mr", "u": "{0}_u"})
    long_df = reshape.unpivot_compound(wide_df, ["id"], *pivot_args)
    assert_rows(long_df, [(1, "no", 10, None), (1, "no2", 20, 2)])
    assert_rows(reshape.pivot_measures(long_df, ["id"], *pivot_args), wide_df)


def test_split_name_expands_parts_into_columns(table):
    names_df = table("name STRING, v INT", [("no2_mr", 1), ("flag", 2)])
    actual = reshape.split_name(names_df, "name", ["a", "b"])
    assert_rows(actual, [(1, "no2", "mr"), (2, "flag", None)])


def test_union_by_name_and_nest_unnest_round_trip(table):
    union_df = reshape.union_by_name(
        [table("k INT, a INT", [(1, 5)]), table("b INT, k INT", [(7, 1), (8, 2)])]
    )
    expected = [(1, 5, None), (1, None, 7), (2, None, 8)]
    nested_df = reshape.nest(union_df, ["k"], ["a", "b"], into="rows")
    assert nested_df.count() == 2
    assert_rows(reshape.unnest(nested_df, "rows"), expected)


def test_resample_mean_ignores_missing_values_and_omits_empty_buckets(table):
    readings = [(0, 1.0), (5, NAN), (9.9, 3.0), (10, None), (30, 7.0)]
    df = table("k INT, ts TIMESTAMP, v DOUBLE", [(1, at(s), v) for s, v in readings])
    expected = [(1, at(0), 2.0), (1, at(10), None), (1, at(30), 7.0)]
    assert_rows(resample.resample_mean(df, ["k"], ["v"]), expected)


def test_resampled_uncertainty_propagates_nulls_and_lod_counts_all_ticks(table):
    ticks = [(10.0, 3.0, 4.0), (20.0, 4.0, 4.0), (None, 0.0, None), (30.0, 5.0, 4.0)]
    rows = [(1, at(1), *tick) for tick in ticks]
    rows += [(2, at(1), 1.0, None, None), (2, at(2), 3.0, 1.0, 2.0)]
    actual = resample.resample_with_uncertainty(
        table("k INT, ts TIMESTAMP, mr DOUBLE, u DOUBLE, lod DOUBLE", rows), ["k"]
    )
    expected = [
        (1, at(0), 4, 20.0, math.sqrt(12.5), 2.0),
        (2, at(0), 2, 2.0, None, math.sqrt(2)),
    ]
    assert_rows(actual, expected)


def test_weighted_means(table):
    groups = {
        "plain": [(10.0, 1.0), (20.0, 2.0)],
        "no value": [(None, 1.0), (20.0, 2.0)],
        "no uncertainty": [(10.0, None)],
        "certain": [(10.0, 0.0), (20.0, 2.0)],
    }
    rows = [(key, at(1), *tick) for key, ticks in groups.items() for tick in ticks]
    ticks = table("k STRING, ts TIMESTAMP, mr DOUBLE, u DOUBLE", rows)
    assert_rows(
        resample.resample_weighted(ticks, ["k"]).select("k", "mrw", "u_mrw"),
        [
            ("plain", 12.0, math.sqrt(0.8)),
            ("no value", None, math.sqrt(0.8)),
            ("no uncertainty", None, None),
            ("certain", None, 0.0),
        ],
    )


def test_time_spine_contains_each_timestamp_once(table):
    buckets_df = table(
        "k INT, ts TIMESTAMP", [(1, at(-20)), (1, at(25000)), (2, at(70))]
    )
    expected = [(1, at(seconds)) for seconds in range(-20, 25001, 10)] + [(2, at(70))]
    assert_rows(resample.build_time_spine(buckets_df, ["k"]), expected)


def test_merge_instruments_left_joins_onto_time_spine(table):
    def make_instrument_df(column, rows):
        return table(f"flight_id STRING, ts TIMESTAMP, {column} INT", rows)

    merged_df = joins.merge_instruments(
        make_instrument_df("a", [("f", at(0), 1), ("f", at(10), 2)]),
        make_instrument_df("b", [("f", at(10), 3), ("f", at(20), 4), ("g", at(0), 5)]),
    )
    assert_rows(merged_df, [("f", at(0), 1, None), ("f", at(10), 2, 3)])


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_and_broadcast_lookups_match_plain_join(table, how):
    keys = ["hot"] * 60 + ["cold", "unknown", None]
    df = table(
        "k STRING, ts TIMESTAMP", [(key, at(60 * i)) for i, key in enumerate(keys)]
    )
    lookup_df = table("k STRING, v INT", [("hot", 1), ("cold", 2), ("unused", 3)])
    expected = df.join(lookup_df, "k", how).toArrow()
    for broadcast in (True, False):
        assert_rows(
            joins.lookup_join(df, lookup_df, ["k"], how, broadcast=broadcast), expected
        )


@pytest.mark.parametrize("max_listed", [1, 10])
def test_key_filter_returns_same_rows_with_in_list_or_join(table, max_listed):
    df = table(
        "k STRING, v INT", [("it's", 1), ("b", 2), ("b", 2), ("c", 3), (None, 4)]
    )
    keys_df = table("k STRING", [("it's",), ("b",), ("b",), (None,)])
    assert_rows(
        joins.build_key_filter(keys_df, "k", max_listed)(df),
        [("it's", 1), ("b", 2), ("b", 2)],
    )
    assert joins.build_key_filter(keys_df.limit(0), "k", max_listed)(df).isEmpty()


def test_groups_with_any_non_null_value_keep_all_rows(table):
    expected = [(1, at(0), None, None), (1, at(1), None, 5)]
    df = table("k INT, ts TIMESTAMP, a INT, b INT", [*expected, (2, at(0), None, None)])
    flagged_df = joins.with_group_aggregates(
        df, ["k"], {"filled": joins.has_any_value(["a", "b"])}
    )
    assert_rows(flagged_df.filter("filled").drop("filled"), expected)
