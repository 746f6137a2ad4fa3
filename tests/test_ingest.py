"""Tests for CSV ingestion. All input files, including the malformed ones, are synthetic."""

import pytest

from tests.support import collect_sorted_tuples
from tillcast.jobs.ingest import ingest_csv
from tillcast.operators.quality import compute_control_totals

EXPORTS = {
    "sales_wide": 'id,item_id,dept_id,cat_id,store_id,state_id,d_2,d_1\nx," 5"" pot, é ",D,C,S,N,40000,\n',
    "retail_calendar": 'date,weekday,wm_yr_wk,d,event_name_1\n2024-01-06,Saturday,12401,d_1,"Pots, Pans"\n',
    "sell_prices": "store_id,item_id,wm_yr_wk,sell_price\nS,A,12401,1.5\nS,A,12401,1.5\nS,A,12402,\n",
}


@pytest.fixture
def convert(spark, tmp_path):
    def run_ingest(multi_line=False, **overrides):
        for name, text in (EXPORTS | overrides).items():
            (tmp_path / f"{name}.csv").write_text(text, "utf-8")
        return ingest_csv(spark, str(tmp_path), str(tmp_path / "out"), multi_line)

    return run_ingest


def test_preserves_values_and_types(convert):
    inputs = convert()
    assert collect_sorted_tuples(inputs.export) == [
        ("x", ' 5" pot, é ', "D", "C", "S", "N", 40000, None)
    ]
    assert collect_sorted_tuples(inputs.prices.select("wm_yr_wk", "sell_price")) == [
        (12401, 1.5),
        (12401, 1.5),
        (12402, None),
    ]
    assert collect_sorted_tuples(inputs.calendar.select("d", "event_name")) == [
        (1, "Pots, Pans")
    ]
    assert ("sell_price", 3, 1, 3.0) in collect_sorted_tuples(
        compute_control_totals(inputs.prices)
    )
    assert ("item_id", 0, 0, 0.0) in collect_sorted_tuples(
        compute_control_totals(inputs.prices.limit(0))
    )


def test_multi_line_option_parses_quoted_newlines(convert):
    inputs = convert(
        multi_line=True,
        sell_prices='store_id,item_id,wm_yr_wk,sell_price\nS,"A\nB",1,2\n',
    )
    assert collect_sorted_tuples(inputs.prices) == [("S", "A\nB", 1, 2.0)]


def test_rerun_skips_completed_tables_and_retries_failed_table(convert):
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        convert(sell_prices=EXPORTS["sell_prices"] + "S,A,12403,cheap\n")
    inputs = convert(sales_wide="no longer a sales export")
    assert (inputs.export.count(), inputs.prices.count()) == (1, 3)


def test_missing_column_raises_error(convert):
    with pytest.raises(ValueError, match="sell_price"):
        convert(sell_prices="store_id,item_id,wm_yr_wk\nS,A,1\n")


def test_finds_exports_by_alternate_file_names(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sales_wide.csv"):
        ingest_csv(spark, str(tmp_path), f"{tmp_path}/out")
    for name, text in zip(
        ["sales_train_validation", "calendar", "sell_prices"],
        EXPORTS.values(),
        strict=True,
    ):
        (tmp_path / f"{name}.csv").write_text(text, "utf-8")
    assert ingest_csv(spark, str(tmp_path), f"{tmp_path}/out").export.count() == 1
