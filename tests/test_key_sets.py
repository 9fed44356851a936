"""KeySet splits matched and unmatched rows exactly, and prefilters most unmatched rows before the shuffle."""

from starloom.operators.key_sets import KeySet
from starloom.operators.skew import NO_HOT_KEYS
from starloom.sources.tables import materialize
from tests.support import assert_rows_equal


def test_splits_rows_exactly_and_shuffles_few_unmatched_rows(any_spark):
    df = any_spark.range(5000).selectExpr("string(nullif(id, 0)) AS key", "id")
    key_set = KeySet(materialize(df.where("id % 10 = 0").select("key")), "key")
    unshuffled_df, shuffled_df = key_set.others(df)
    assert_rows_equal(
        key_set.join(df, NO_HOT_KEYS), [(str(n), n) for n in range(10, 5000, 10)]
    )
    expected_unmatched = [(None, 0), *((str(n), n) for n in range(5000) if n % 10)]
    assert_rows_equal(unshuffled_df.union(shuffled_df), expected_unmatched)
    assert 499 <= key_set.candidates(df).count() < 750


def test_empty_key_set_matches_no_rows(any_spark):
    df = any_spark.range(3)
    key_set = KeySet(materialize(df.limit(0)), "id")
    unshuffled_df, shuffled_df = key_set.others(df)
    assert_rows_equal(key_set.join(df), [])
    assert_rows_equal(unshuffled_df.union(shuffled_df), [(0,), (1,), (2,)])
