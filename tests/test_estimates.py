"""Tests that approximate results stay within their error bounds."""

import numpy as np

from tests.support import frame
from tillcast.plans.accuracy.queries import approx_error_bands, forecast_intervals
from tillcast.plans.demand.queries import approx_selling_items


def assert_near_quantile(
    values: np.ndarray, estimate: float, quantile: float, rank_error: float
) -> None:
    assert np.isclose(values, estimate, rtol=1e-12, atol=1e-12).any()
    assert (values < estimate - 1e-12).mean() <= quantile + rank_error
    assert (values <= estimate + 1e-12).mean() >= quantile - rank_error


def test_approx_error_bands_are_within_rank_error(spark, chain):
    groups = chain.frame("scored_rows", "split = 'validation'").groupby(
        ["store_id", "llm_archetype"]
    )
    bands = frame(approx_error_bands(spark, chain.folder))
    assert len(bands) == len(groups)
    for band in bands.itertuples():
        group = groups.get_group((band.store_id, band.llm_archetype))
        assert band.row_count == len(group) and band.low <= band.middle <= band.high
        for estimate, quantile in (
            (band.low, 0.05),
            (band.middle, 0.5),
            (band.high, 0.95),
        ):
            assert_near_quantile(
                (group.sales - group.predicted_sales).to_numpy(),
                estimate,
                quantile,
                0.01,
            )


def test_approx_selling_items_are_close_to_exact_counts(spark, chain):
    estimates = frame(approx_selling_items(spark, chain.folder))
    join_keys = ["dimension", "member", "wm_yr_wk", "units"]
    joined = estimates.merge(
        chain.frame("exact_selling_items"),
        on=join_keys,
        how="outer",
        suffixes=("", "_exact"),
    )
    abs_errors = (joined.selling_items - joined.selling_items_exact).abs()
    assert (
        abs_errors <= np.maximum(2, 0.05 * joined.selling_items_exact)
    ).all() and joined.selling_items.min() >= 1


def test_intervals_cover_90_percent_of_held_out_rows(spark, sample):
    intervals = frame(forecast_intervals(spark, sample.folder))
    assert len(intervals) == len(sample.table("split_rows", "split = 'test'"))
    assert (
        0.87
        <= intervals.sales.between(intervals.low - 1e-9, intervals.high + 1e-9).mean()
        <= 0.93
    )


def test_open_and_closed_intervals_bracket_nominal_coverage_with_boundary_ties(
    spark, tiny
):
    intervals = frame(forecast_intervals(spark, tiny.folder))
    assert ((intervals.low >= 0) & (intervals.low <= intervals.high)).all()
    assert (
        intervals.sales.between(intervals.low - 1e-9, intervals.high + 1e-9).mean()
        >= 0.9
    )
    assert (
        intervals.sales.between(intervals.low + 1e-9, intervals.high - 1e-9).mean()
        <= 0.9
    )
