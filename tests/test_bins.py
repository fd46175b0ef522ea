"""Test equal-frequency binning against a reference implementation that ranks every value."""

import numpy as np
import pyarrow as pa
import pytest

from spotwatt.operators import quantiles

NUM_BINS = 15


def compute_expected_bins(values):
    distinct, counts = np.unique(values, return_counts=True)
    bin_ids = np.floor((counts.cumsum() - counts / 2) * NUM_BINS / len(values))
    return [
        (distinct[bin_ids == bin_id].min(), distinct[bin_ids == bin_id].max())
        for bin_id in np.unique(bin_ids)
    ]


def assert_exact_bins(spark, groups):
    rows = [
        {"name": name, "value": value}
        for name, values in groups.items()
        for value in (*values, None)
    ]
    bins_df = quantiles.equal_frequency_bins(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["name"], "value", NUM_BINS
    )
    assert sorted(bins_df.collect()) == [
        (name, *bounds)
        for name in sorted(groups)
        for bounds in compute_expected_bins(groups[name])
    ]


@pytest.fixture
def random():
    return np.random.default_rng(1)


def test_bins_are_exact_across_distributions(spark, random):
    groups = {
        "around zero": random.normal(0, 50, 3000).round(2),
        "narrow": random.normal(50, 1e-4, 1000),
        "tiny": random.normal(0, 1e-200, 1000),
        "one frequent": [*[1000.0] * 2000, *random.normal(1000, 5, 1000)],
        "extreme": [-np.inf, -1e308, -0.0, 0.0, 5e-324, 1e308, np.inf],
        "constant": [7.0] * 10,
    }
    assert_exact_bins(spark, groups)


def test_binning_avoids_sorting_most_distinct_values(spark, random, monkeypatch):
    def spy_range_blocks(df, *args, original=quantiles.range_blocks):
        sorted_row_counts.append(df.count())
        return original(df, *args)

    sorted_row_counts = []
    monkeypatch.setattr(quantiles, "range_blocks", spy_range_blocks)
    assert_exact_bins(spark, {"load": random.uniform(1000, 9000, 50_000)})
    assert 0 < sum(sorted_row_counts) < 5_000
