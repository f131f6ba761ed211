"""Per-key running aggregates match `look_back` and split only the keys that exceed the size limit."""

import pytest
from pyspark.sql.functions import col

from tallyhall.operators import ordered
from tests.support import make_df, stop


@pytest.mark.parametrize(
    ("limit", "sliced_keys"), [(1000, set()), (50, {0, None}), (0, {0, 1, 2, 3, None})]
)
def test_running_aggregates_split_only_large_groups_and_match_look_back(
    spark, monkeypatch, limit, sliced_keys
):
    keys = [0] * 200 + [None] * 60 + [1] * 50 + [2, 2, 3]
    rows = [(key, i * 37 % 313, None if i % 3 else i) for i, key in enumerate(keys)]
    df = make_df(spark, "key int, at int, value int", rows)
    aggregates = {"sums": {"total": col("value")}, "lasts": {"previous": col("value")}}
    original_look_back = ordered.look_back
    recorded_keys = set()
    expected = original_look_back(df, ["key"], ["at"], **aggregates)

    def look_back_spy(subset_df, *args):
        recorded_keys.update(row.key for row in subset_df.collect())
        return original_look_back(subset_df, *args)

    monkeypatch.setattr(ordered, "look_back", look_back_spy)
    monkeypatch.setattr(ordered, "MAX_UNSLICED_GROUP", limit)
    result = ordered.with_running_aggregates_by_key(df, ["key"], ["at"], **aggregates)
    assert result.dtypes == expected.dtypes
    assert result.orderBy("at").collect() == expected.orderBy("at").collect()
    assert recorded_keys == sliced_keys
