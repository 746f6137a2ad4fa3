"""Chain-wide train, validation and test splits by date, and per-series holdouts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY

VALIDATION_DAYS = 28
TEST_DAYS = 28
HOLDOUT_ROWS = 28


@dataclass(frozen=True)
class Cutoffs:
    """Inclusive end dates of the train and validation splits. Later dates belong to the test split."""

    train_end: date
    validation_end: date

    @property
    def is_train(self) -> Column:
        return F.col("date") <= self.train_end

    @property
    def is_validation(self) -> Column:
        return (F.col("date") > self.train_end) & (F.col("date") <= self.validation_end)

    @property
    def is_test(self) -> Column:
        return F.col("date") > self.validation_end

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``split``: 'train', 'validation' or 'test'."""
        split = (
            F.when(self.is_train, "train")
            .when(self.is_test, "test")
            .otherwise("validation")
        )
        return rows.withColumn("split", split)


def latest_dates(rows: DataFrame, count: int, max_extra: int = 0) -> list[date]:
    """Return up to ``count + max_extra`` latest distinct dates, newest first. Raise if there are fewer than ``count``."""
    date_rows = (
        rows.select("date")
        .distinct()
        .orderBy(F.desc("date"))
        .limit(count + max_extra)
        .collect()
    )
    if len(date_rows) < count:
        raise ValueError(
            f"The split needs at least {count} distinct dates, but there are {len(date_rows)}"
        )
    return [row.date for row in date_rows]


def compute_split_cutoffs(
    rows: DataFrame, validation_days: int = VALIDATION_DAYS, test_days: int = TEST_DAYS
) -> Cutoffs:
    """Reserve the latest dates for testing and the preceding ones for validation, counting only dates with rows."""
    if validation_days < 1 or test_days < 0:
        raise ValueError(
            "There must be at least one validation day, and no fewer than zero test days"
        )
    dates = latest_dates(rows, test_days + validation_days + 1)
    return Cutoffs(train_end=dates[-1], validation_end=dates[test_days])


def summarize_splits(rows: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return the date range, row count, series count and total units of each split."""
    per_series = (
        cutoffs.label(rows)
        .groupBy("split", *SERIES_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("row_count"),
            F.sum("sales").alias("units"),
        )
    )
    return per_series.groupBy("split").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("series_count"),
        F.sum("units").alias("units"),
    )


def series_tail(rows: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` rows of each series, with ``rows_from_end`` starting at 1 for the latest row.

    Spark also applies the limit before the shuffle, so only the tail rows are shuffled.
    """
    newest_first = Window.partitionBy(SERIES_KEY).orderBy(F.desc("date"))
    numbered = rows.withColumn("rows_from_end", F.row_number().over(newest_first))
    return numbered.filter(F.col("rows_from_end") <= count)
