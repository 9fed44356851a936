"""Tests comparing the reusable operators to brute-force results, under default and hot-key plans."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, zip_longest

import pytest
from pyspark.sql.functions import col, spark_partition_id

from starloom.operators import matching, ordering, quality, skew, versions
from starloom.operators.components import connected_components
from starloom.operators.itemsets import find_frequent_itemsets
from tests.support import assert_rows_equal, to_multiset


def generate_skewed_keys(count, seed):
    """Return random keys, of which about a third are 'hot' and some are null."""
    cold_keys = [f"key-{i}" for i in range(count // 3)]
    weights = [len(cold_keys) / 2, len(cold_keys) / 20] + [1] * len(cold_keys)
    return random.Random(seed).choices(["hot", None, *cold_keys], weights, k=count)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(0).sample(range(10_000), 500)
    df = spark.createDataFrame([(value,) for value in values], "value int").repartition(
        5
    )
    expected = [(value, row_no) for row_no, value in enumerate(sorted(values), start=1)]
    assert_rows_equal(ordering.add_global_row_number(df, ["value"], "place"), expected)
    assert_rows_equal(
        ordering.add_global_row_number(df.limit(0), ["value"], "place"), []
    )


def test_ties_share_rank_and_quantile_score(any_spark):
    values = [7] * 12 + list(range(21))
    df = any_spark.createDataFrame(list(enumerate(values)), "id int, value int")
    ranks_df = ordering.rank_descending(df, "value", "id", "rank").select(
        "value", "rank"
    )
    assert_rows_equal(
        ranks_df, [(v, 1 + sum(other > v for other in values)) for v in values]
    )
    scores_df = ordering.with_quantile_scores(df, {"score": col("value")}, 5).drop("id")
    assert_rows_equal(
        scores_df,
        [(v, 1 + 5 * sum(o < v for o in values) // len(values)) for v in values],
    )


def test_surrogate_keys_are_unique_and_deterministic(spark):
    df = spark.range(40_000)
    keyed_rows = to_multiset(ordering.add_surrogate_keys(df, ["id"], "key", above=100))
    keys = {key for key, _ in keyed_rows}
    assert len(keys) == 40_000 and min(keys) > 100
    assert (
        to_multiset(
            ordering.add_surrogate_keys(df.repartition(3), ["id"], "key", above=100)
        )
        == keyed_rows
    )


def test_group_row_number_with_lag_and_lead(any_spark):
    data = list(zip(generate_skewed_keys(150, seed=1), range(150)))
    df = any_spark.createDataFrame(data[::-1], "key string, value int")
    numbered_df = ordering.add_group_row_number(
        df, ["key"], ["value"], "place", ["value"], ["value"]
    )
    expected = [
        (key, row_no, *window)
        for key, values in group_by_key(data).items()
        for row_no, window in enumerate(
            zip([None, *values], values, [*values[1:], None]), start=1
        )
    ]
    assert_rows_equal(
        numbered_df.select("key", "place", "previous_value", "value", "next_value"),
        expected,
    )


def test_join_by_position_keeps_unmatched_rows(any_spark):
    left, right = (
        list(zip(generate_skewed_keys(size, size), range(size))) for size in (120, 100)
    )
    joined_df = matching.join_by_position(
        any_spark.createDataFrame(left, "key string, a int"),
        any_spark.createDataFrame(right, "key string, b int"),
        "key",
        order=["a", "b"],
        position="position",
    )
    left, right = group_by_key(left), group_by_key(right)
    expected = [
        (key, position, a, b, a is not None, b is not None)
        for key in {*left, *right}
        for position, (a, b) in enumerate(zip_longest(left[key], right[key]))
    ]
    assert_rows_equal(joined_df, expected)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    data = [("a", 1, "old"), ("a", 2, None), (None, 4, "last"), (None, 3, "first")]
    df = spark.createDataFrame(data, "key string, position int, value string")
    assert_rows_equal(matching.get_latest_per_key(df, ["key"], ["position"]), data[1:3])


def test_join_best_match_prefers_exact_match_over_newer_candidate(any_spark):
    candidates = [("p", "x", 1), ("p", "x", 2), ("p", "y", 3)]
    candidates_df = any_spark.createDataFrame(
        candidates, "id string, name string, age int"
    )
    expected = [("p", "x", 2)] * 6 + [("p", "z", 3), ("p", None, 3), ("q", "x", None)]
    df = any_spark.createDataFrame(
        [row[:2] for row in expected], "id string, name string"
    )
    joined_df = matching.join_best_match(
        df, candidates_df, "id", "name", "age", {"picked": "age"}
    )
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how):
    keys = {
        "a": generate_skewed_keys(90, 2)
        + ["left only"] * 9
        + ["hot left"] * 9
        + ["hot right"],
        "b": generate_skewed_keys(90, 3)
        + ["right only"] * 9
        + ["hot left"]
        + ["hot right"] * 5,
    }
    left_df, right_df = (
        spark_at_scale.createDataFrame(
            list(enumerate(values)), f"{name} int, key string"
        )
        for name, values in keys.items()
    )
    salted_df = skew.salted_join(
        left_df, right_df, "key", how, hot_right=skew.detect_hot_keys(right_df, "key")
    )
    assert to_multiset(salted_df) == to_multiset(left_df.join(right_df, "key", how))


def test_hot_key_is_detected_and_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(600_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 4) AS key"
    )
    lookup_df = session.range(150_000).toDF("key")
    assert skew.detect_hot_keys(skewed_df, "key").values == [0]
    assert max_partition_fraction(skewed_df.join(lookup_df, "key")) > 1 / 3
    assert max_partition_fraction(skew.salted_join(skewed_df, lookup_df, "key")) < 1 / 6
    numbered_df = ordering.add_group_row_number(
        skewed_df, ["key"], ["id"], "place"
    ).where("place > 1")
    assert max_partition_fraction(numbered_df) < 1 / 6


def test_key_is_not_hot_when_small_relative_to_partition_size(spark):
    df = spark.range(8_000_000).selectExpr("if(id % 80 = 0, 0, id) AS key")
    assert not skew.detect_hot_keys(df, "key")


def test_as_of_join_returns_version_effective_on_event_date(any_spark):
    rng = random.Random(4)
    start = datetime(2021, 1, 1)
    version_rows = [
        (entity_id, start + timedelta(hours=12 * rng.randrange(400)), row_no)
        for row_no, entity_id in enumerate(["long"] * 120 + ["short"] * 3 + ["single"])
    ]
    days = [date(2020, 11, 20) + timedelta(offset) for offset in range(300)] + [
        date(2261, 1, 1)
    ]
    events = [
        (entity_id, day)
        for entity_id in ("long", "short", "single", "new", None)
        for day in days
    ]

    def get_effective_version(entity_id, day):
        history = sorted(
            version[1:] for version in version_rows if version[0] == entity_id
        )
        candidates = [
            version for version in history if version[0].date() <= day
        ] or history[:1]
        return candidates[-1][1] if history else None

    versions_df = any_spark.createDataFrame(
        version_rows, "id string, creation_date timestamp_ntz, row_no int"
    )
    joined_df = versions.join_version_as_of(
        any_spark.createDataFrame(events, "id string, day date"),
        versions.build_scd2_history(versions_df, "id"),
        "id",
        col("day"),
        {"found": "row_no"},
    )
    assert_rows_equal(
        joined_df, [(*event, get_effective_version(*event)) for event in events]
    )


@pytest.mark.parametrize("large_basket", [8, 1000])
def test_frequent_itemsets_do_not_truncate_large_baskets(spark, large_basket):
    rng = random.Random(5)
    baskets = [rng.choices(range(14), k=rng.randint(1, 6)) for _ in range(60)]
    baskets += [list(range(size)) for size in (10, 12, 16, 20)]
    baskets += [rng.sample(range(30), 9) for _ in range(70)]
    data = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = spark.createDataFrame(data, "basket int, item int")
    itemsets_df, basket_count = find_frequent_itemsets(
        df, 4, min_baskets=4, large_basket=large_basket
    )
    support_counts = Counter(
        subset
        for items in baskets
        for size in range(1, 5)
        for subset in combinations(sorted(set(items)), size)
    )
    assert basket_count == len(baskets)
    assert_rows_equal(
        itemsets_df,
        [(subset, count) for subset, count in support_counts.items() if count >= 4],
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(node, node + 1) for node in range(40)]
    star = [(node, 100) for node in range(101, 200)]
    cycles = [(300, 301), (301, 300), (400, 400)]
    edges_df = spark.createDataFrame(chain + star + cycles, "a int, b int")
    components = group_by_key(
        (row.component, row.node) for row in connected_components(edges_df).collect()
    )
    expected = [list(range(41)), list(range(100, 200)), [300, 301]]
    assert sorted(map(sorted, components.values())) == expected


def test_conform_to_schema_casts_types_and_raises_on_missing_columns(spark):
    df = spark.sql("SELECT 'x' AS extra, '7' AS days")
    assert_rows_equal(quality.conform_to_schema(df, "days int"), [(7,)])
    with pytest.raises(ValueError, match="order_id"):
        quality.conform_to_schema(df, "days int, order_id string")
