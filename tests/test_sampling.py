"""Seeded sampling of items per group."""

import pytest

from voucherlake.operators.dimensions import hashed_rank_sample, sample_within


@pytest.mark.parametrize("expected", [1, 32])  # with 1, many groups get too few low hashes
def test_sample_within_equals_ranking_all_pairs(spark, expected):
    groups = spark.createDataFrame([(i, ("News", "Food", "Empty", None)[i % 4]) for i in range(200)], "store_id long, category string")
    items = spark.createDataFrame([(f"d{i}", "News" if i % 50 else "Food") for i in range(400)] + [("x", None)], "domain string, category string")
    every = hashed_rank_sample(groups.join(items, "category"), "store_id", "domain", 3).select("store_id", "domain")
    found = sample_within(groups, items, "store_id", "domain", "category", 3, expected=expected)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, every.collect())) and found.count() == 300
