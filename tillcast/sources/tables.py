"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode deletes a table before writing its replacement. Here each write goes to a
new numbered subdirectory instead, and is committed only once Spark writes its ``_SUCCESS`` marker::

    sales/00000001-snapshot/period=0/
    sales/00000001-snapshot/period=1/
    sales/00000002-changes-batch7/period=1/
    sales/00000010-merged2-batch14/period=1/     compacts versions 2 to 9 of this partition

Each period partition is merged on read: newer layers override its base layer by key. Nothing is ever
deleted, so concurrent reads are safe. Only one writer per table is supported at a time.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import dropwhile, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import keyed
from tillcast.sources import files

MAX_LAYERS = 8
PERIOD_DAYS = 91
PERIOD_WEEKS = 13

_VERSION_NAME = re.compile(r"([0-9]{8})-(snapshot|changes|merged)([0-9]*)(?:-(.+))?")


class Version(NamedTuple):
    """A single write. Within its partitions, it covers versions ``since`` through ``number``."""

    number: int
    kind: str
    since: int
    tag: str | None
    path: str


# Maps each period partition to its active versions, newest first. Unpartitioned tables use the single key None.
Layers = dict[int | None, list[Version]]


class StoredTable:
    """A versioned, zstd-compressed Parquet table under ``folder``.

    ``key`` is the non-null primary key, required for upserts. Files are sorted by ``cluster_by`` so that
    filters on those columns skip most Parquet pages. ``along`` is the column used for range pruning
    (by default the first clustering column); changes are expected to span a narrow range of it.
    With a ``period_length``, the table is partitioned into periods of that many days or numeric values
    of that column, and an upsert only writes to the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        period_length: int | None = None,
        along: str | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = list(key)
        self.cluster_by = list(cluster_by)
        self.period_length = period_length
        self.along = along or next(iter(cluster_by), None)
        self._schema = None
        self._periods: dict[Version, list[int | None]] = {}

    def newest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self._finished(), None)

    def exists(self, before: str | None = None) -> bool:
        return bool(self._layers(before))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table, ignoring the latest writes if their tag matches ``before``.

        A step that passes its own tag as ``before`` sees the same rows when retried after a failure.
        """
        return self._overlay(self._existing_layers(before))

    def read_near(self, df: DataFrame, before: str | None = None) -> DataFrame:
        """Like :meth:`read`, but prune to the partitions and ``along`` range covered by ``df``."""
        if not self.period_length:
            return (
                self.read(before).filter(keyed.build_pushdown_filter(df, self.along))
                if self.along
                else self.read(before)
            )
        layers = self._existing_layers(before)
        period_col = self._period(df)
        periods_agg = F.collect_set(F.when(period_col.isin(list(layers)), period_col))
        low, high, matched_periods = df.agg(
            F.min(self.along), F.max(self.along), periods_agg
        ).first()
        pruned_df = self._overlay(
            {period: layers[period] for period in matched_periods}
        )
        return pruned_df.filter(F.col(self.along).between(low, high))

    def replace(
        self, df: DataFrame, tag: str | None = None, in_order: bool = False
    ) -> DataFrame:
        """Replace the table with ``df`` and return the written rows. Set ``in_order`` if ``df`` is already sorted."""
        return self._write(df, "snapshot", tag, in_order)

    def upsert(
        self, df: DataFrame, tag: str | None = None, in_order: bool = False
    ) -> DataFrame:
        """Upsert ``df`` (one row per key) as a layer containing only those rows, and return the written rows.

        When a partition exceeds ``MAX_LAYERS`` layers, its newest layers are compacted, stopping before the
        first layer that is more than twice their combined size. Small upserts therefore never trigger a
        large rewrite, and write amplification is logarithmic.
        """
        if not self.key:
            raise ValueError("An upsert needs the table's key")
        if not self.exists():
            return self.replace(df, tag, in_order)
        empty_df = self._overlay({})
        if sorted(df.dtypes) != sorted(empty_df.dtypes):
            raise ValueError(
                f"The table in {self.folder} holds {empty_df.schema.simpleString()}, not {df.dtypes}"
            )
        written_df = self._write(df.select(empty_df.columns), "changes", tag, in_order)
        for period, versions in self._layers().items():
            if len(versions) > MAX_LAYERS:
                self._merge_newest(period, versions, tag)
        return written_df

    def changes_since(self, version_number: int) -> DataFrame:
        """Return all rows written after ``version_number``.

        If any of those versions were removed, their compacted layers are read instead and may include older rows.
        """
        newer = list(
            takewhile(lambda version: version.number > version_number, self._finished())
        )
        if len(newer) == self.newest().number - version_number:
            partitions = [
                (v, period)
                for v in newer
                if v.kind != "merged"
                for period in self._periods[v]
            ]
        else:
            partitions = [
                (v, period)
                for period, versions in self._layers().items()
                for v in versions
                if v in newer
            ]
        return self._scan(partitions).drop("_version")

    def expired_paths(self) -> list[str]:
        """Return version directories that are safe to delete: not needed to read the table or retry its last step."""
        if not (latest := self.newest()):
            return []
        retained = {
            v
            for tag in (None, latest.tag)
            for versions in self._layers(tag).values()
            for v in versions
        }
        # Retain the latest snapshot, since it hides any older versions that remain on disk.
        retained.add(
            next(
                (version for version in self._finished() if version.kind == "snapshot"),
                latest,
            )
        )
        return [
            v.path
            for v in self._started()
            if v.number < latest.number and v not in retained
        ]

    def _merge_newest(
        self, period: int | None, versions: list[Version], tag: str | None
    ) -> None:
        sizes = [
            files.size(
                self.spark, v.path if period is None else f"{v.path}/period={period}"
            )
            for v in versions
        ]
        num_layers = next(
            (i for i in range(1, len(sizes)) if sizes[i] > 2 * sum(sizes[:i])),
            len(sizes),
        )
        if num_layers > 1:
            self._write(
                self._overlay({period: versions[:num_layers]}),
                f"merged{versions[num_layers - 1].since}",
                tag,
            )

    def _overlay(self, layers: Layers) -> DataFrame:
        single_layer_df = self._scan(
            [
                (versions[0], period)
                for period, versions in layers.items()
                if len(versions) == 1
            ]
        )
        to_merge = {
            period: versions for period, versions in layers.items() if len(versions) > 1
        }
        if not to_merge:
            return single_layer_df.drop("_version")
        if not self.key:
            raise ValueError(
                f"The table in {self.folder} has upserts, so reading it needs its key"
            )
        updates_df = self._scan(
            [
                (v, period)
                for period, versions in to_merge.items()
                for v in versions[:-1]
            ]
        )
        latest_df = (
            keyed.get_latest_records(updates_df, self.key, ["_version"])
            if max(map(len, to_merge.values())) > 2
            else updates_df
        )
        base_df = self._scan(
            [(versions[-1], period) for period, versions in to_merge.items()]
        )
        return (
            single_layer_df.unionByName(self._untouched(base_df, updates_df))
            .unionByName(latest_df)
            .drop("_version")
        )

    def _untouched(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Anti-join ``base_df`` with the updated keys. If too many to broadcast, shuffle only the overlapping range."""
        along = self.along if self.along in self.key else self.key[0]
        update_count, low, high = updates_df.agg(
            F.count("*"), F.min(along), F.max(along)
        ).first()
        keys_df = updates_df.select(self.key)
        if update_count <= keyed.BROADCAST_ROWS:
            return base_df.join(F.broadcast(keys_df), self.key, "left_anti")
        in_range = F.col(along).between(low, high)
        overlap_count, overlap_low, overlap_high = (
            base_df.filter(in_range)
            .agg(F.count("*"), F.min(along), F.max(along))
            .first()
        )
        if not overlap_count:
            return base_df
        join_inputs = base_df.filter(in_range), keys_df.filter(
            F.col(along).between(overlap_low, overlap_high)
        )
        overlap_df, keys_df = (
            keyed.repartition_by_row_count(df, self.key, overlap_count + update_count)
            for df in join_inputs
        )
        return base_df.filter(~in_range).unionByName(
            overlap_df.join(keys_df.hint("merge"), self.key, "left_anti")
        )

    def _started(self) -> Iterator[Version]:
        for name in reversed(files.list_names(self.spark, self.folder)):
            if match := _VERSION_NAME.fullmatch(name):
                number, kind, since, tag = match.groups()
                since = 0 if kind == "snapshot" else int(since or number)
                yield Version(int(number), kind, since, tag, f"{self.folder}/{name}")

    def _finished(self) -> Iterator[Version]:
        for version in self._started():
            if version not in self._periods:
                names = files.list_names(self.spark, version.path)
                if "_SUCCESS" not in names:
                    continue
                periods = [
                    int(name.removeprefix("period="))
                    for name in names
                    if name.startswith("period=")
                ]
                self._periods[version] = (
                    [None]
                    if any(name.startswith("part-") for name in names)
                    else periods
                )
            yield version

    def _layers(self, before: str | None = None) -> Layers:
        layers = defaultdict(list)
        for version in dropwhile(
            lambda version: before is not None and version.tag == before,
            self._finished(),
        ):
            for versions in (layers[period] for period in self._periods[version]):
                if not versions or version.number < versions[-1].since:
                    versions.append(version)
            if version.kind == "snapshot":
                break
        return dict(layers)

    def _existing_layers(self, before: str | None = None) -> Layers:
        if layers := self._layers(before):
            return layers
        raise FileNotFoundError(f"No finished table in {self.folder}")

    def _period(self, df: DataFrame) -> Column:
        is_date = dict(df.dtypes)[self.along] == "date"
        return F.floor(
            (F.unix_date(self.along) if is_date else F.col(self.along))
            / self.period_length
        )

    def _scan(self, partitions: Sequence[tuple[Version, int | None]]) -> DataFrame:
        """Read the given (version, period) partitions, adding the version number as ``_version``."""
        if self._schema is None:
            (sample_version, *_), *_ = self._existing_layers().values()
            sample_df = self.spark.read.parquet(sample_version.path)
            self._schema = (
                sample_df
                if self._periods[sample_version] == [None]
                else sample_df.drop("period")
            ).schema
        scans = []
        for version in dict(partitions):
            periods = [period for v, period in partitions if v == version]
            df = self.spark.read.schema(self._schema).parquet(version.path)
            if periods != [None]:
                df = df.filter(F.col("period").isin(periods)).drop("period")
            scans.append(df.withColumn("_version", F.lit(version.number)))
        if scans:
            return reduce(DataFrame.unionByName, scans)
        empty_df = (
            self.spark.range(0)
            .limit(0)
            .select(F.lit(None).cast(self._schema).alias("row"))
        )
        return empty_df.select("row.*", F.lit(0).alias("_version"))

    def _write(
        self, df: DataFrame, kind: str, tag: str | None, in_order: bool = False
    ) -> DataFrame:
        version_number = 1 + next((version.number for version in self._started()), 0)
        path = f"{self.folder}/{version_number:08d}-{kind}" + (f"-{tag}" if tag else "")
        partition_columns = {"period": self._period(df)} if self.period_length else {}
        output_df = df.withColumns(partition_columns)
        if self.cluster_by and not in_order:
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *self.cluster_by
            )
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            path, partitionBy=list(partition_columns) or None, compression="zstd"
        )
        if kind == "snapshot" and files.list_names(self.spark, path) == ["_SUCCESS"]:
            # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
            df.limit(0).write.parquet(f"{path}/period=0")
        self._schema, new_version = df.schema, self.newest()
        return self._scan(
            [(new_version, period) for period in self._periods[new_version]]
        ).drop("_version")
