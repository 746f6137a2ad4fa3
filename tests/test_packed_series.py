"""Property-based tests comparing packed series with a day-to-sales dict for random histories and reports."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import collect_sorted_tuples
from tillcast.columns import SERIES_KEY
from tillcast.operators.features import (
    pack_feature_days,
    add_rolling_means,
    add_sales_lags,
)
from tillcast.operators.series import (
    apply_reports,
    pack_reports,
    pack_weekly_units,
    unpivot_sales,
)
from tillcast.session import local_table

FIRST_DAY = 10

units = st.sampled_from([0, 0, 0, 1, 2, 5, 2**31 - 1] * 8 + [None])
export_strategy = (
    st.none()
    | st.lists(units, min_size=1, max_size=3)
    | st.lists(units, min_size=40, max_size=60)
)
reported = st.dictionaries(st.integers(1, 75), st.integers(0, 9), max_size=12)
series_list_strategy = st.lists(
    st.tuples(export_strategy, reported).filter(any), min_size=20, max_size=30
)


def merged_history(export: list | None, reports: dict) -> dict[int, int | None]:
    sales_by_day = dict(enumerate(export or [], start=FIRST_DAY)) | reports
    return {
        d: sales_by_day.get(d) for d in range(min(sales_by_day), max(sales_by_day) + 1)
    }


def trailing_mean(history: dict, d: int, window_size: int) -> float | None:
    values = [history.get(day) for day in range(d - window_size, d)]
    return None if None in values else sum(values) / window_size


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(series_list_strategy)
def test_merged_sales_and_features_match_reference(spark, histories):
    keys = [{"item_id": str(i), "store_id": "S"} for i in range(len(histories))]
    exports, reports, expected = [], [], []
    for key, (export, reported_sales) in zip(keys, histories, strict=True):
        exports += [key | {"first_d": FIRST_DAY, "units": export}] if export else []
        reports += [
            key | {"d": d, "sales": sales} for d, sales in reported_sales.items()
        ]
        history = merged_history(export, reported_sales)
        for d, sales in history.items():
            means = [trailing_mean(history, d, window_size) for window_size in (9, 28)]
            expected.append(
                (
                    key["item_id"],
                    d,
                    sales,
                    history.get(d - 7),
                    *means,
                    None not in (sales, *means),
                )
            )

    key_schema = "item_id string, store_id string"
    packed = local_table(spark, exports, f"{key_schema}, first_d int, units array<int>")
    corrections = pack_reports(
        local_table(spark, reports, f"{key_schema}, d int, sales int")
    )
    series = apply_reports(packed.join(corrections, SERIES_KEY, "full"))
    fully_priced = series.selectExpr(
        "*", "sequence(first_d, first_d + size(units) - 1) AS priced_days"
    )
    df = add_rolling_means(
        add_sales_lags(
            unpivot_sales(pack_weekly_units(pack_feature_days(fully_priced)))
        ),
        [9, 28],
    )
    actual = df.selectExpr(
        "item_id",
        "d",
        "sales",
        "lag_7",
        "rmean_9",
        "rmean_28",
        "array_contains(feature_days, d)",
    )
    assert collect_sorted_tuples(actual) == sorted(expected, key=repr)
