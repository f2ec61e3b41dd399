"""Parquet tables with a declared schema, written so that an interrupted job can be safely rerun.

Tables are plain Parquet directories that any tool can read. Each supports one writer at a time and,
like Spark's own output committer and streaming checkpoints, relies on atomic file system renames.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from io import BytesIO
from typing import NamedTuple

import pyarrow.parquet
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from skyledger import schemas
from skyledger.functions.expressions import named_columns
from skyledger.functions.flights import truncate_to_month
from skyledger.operators.joins import null_safe_join, anti_join
from skyledger.sources.locations import Location, generate_unique_name
from skyledger.sources.scratch import materialize, scratch_scope

MONTH_PARTITION_COLUMN = "month"
LOAD_PARTITION_COLUMN = "load"

_REPLACEMENT_NAME = "replacement"


class StagedWrite(NamedTuple):
    """Table data that is staged but not yet committed, and the number of rows written."""

    rows: DataFrame
    written: int


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return an observed DataFrame and a function that gives its row count after it is written."""
    observation = Observation()
    return (
        df.observe(observation, *named_columns(rows="count(*)")),
        lambda: observation.get["rows"],
    )


def _partition_glob(column: str, values: Iterable | None) -> str:
    """Build a glob matching the partition directories for ``values``, or all of them if None."""
    if values is None:
        return f"{column}=*"
    names = (
        "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        for value in values
    )
    return column + "={" + ",".join(names) + "}"


class Table:
    """A table that is overwritten in full or, if partitioned by month, per partition.

    ``monthly_by`` is the date column from which the month partition is derived. ``sort_by`` sorts
    the rows within each file, so that Parquet statistics enable data skipping. Columns in
    ``looked_up_by`` get Bloom filters, for lookups that do not benefit from the sort order.
    """

    def __init__(
        self,
        root: Location,
        name: str,
        schema: StructType,
        monthly_by: str | None = None,
        sort_by: Sequence[str] = (),
        looked_up_by: Sequence[str] = (),
    ):
        self.spark = root.spark
        self.folder = root / name
        self.schema = schema
        self.monthly_by = monthly_by
        self.sort_by = sort_by
        self.looked_up_by = looked_up_by
        self._changes = root / "_changes" / name

    @property
    def _partitions(self) -> dict[str, DataType]:
        return {MONTH_PARTITION_COLUMN: schemas.DATE} if self.monthly_by else {}

    @property
    def _stored_schema(self) -> StructType:
        return schemas.schema(
            **schemas.get_column_types(self.schema), **self._partitions
        )

    def create(self) -> None:
        """Create the table if it does not exist. The schema file makes an empty table readable."""
        footer = BytesIO()
        pyarrow.parquet.write_metadata(to_arrow_schema(self.schema), footer)
        schema_file = self.folder / "_common_metadata"
        if schema_file.read() != footer.getvalue():
            schema_file.write(footer.getvalue())

    def scan(self, **wanted: Iterable) -> DataFrame:
        """Read the table with its partition columns, pruned to any ``wanted`` partition values.

        Pruned partitions are never listed, so the cost does not grow with the table size.
        """
        if wanted:
            partition_globs = (
                _partition_glob(name, wanted.get(name)) for name in self._partitions
            )
            paths = list(self.folder.glob("/".join(partition_globs)))
        else:
            paths = [self.folder.path] if self.folder.exists() else []
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths)

    def read(self, **wanted: Iterable) -> DataFrame:
        """Like ``scan``, but without partition columns. A missing table is read as empty."""
        return self.scan(**wanted).drop(*self._partitions)

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows in an inclusive date range, pruning the partitions of other months."""
        df = self.scan().where(
            col(MONTH_PARTITION_COLUMN).between(start_date.replace(day=1), end_date)
        )
        return df.where(col(self.monthly_by).between(start_date, end_date)).drop(
            *self._partitions
        )

    def months_of(self, df: DataFrame) -> list[date]:
        """Return the month partitions of ``df``. Distinct months are few enough to collect."""
        months_df = df.selectExpr(truncate_to_month(self.monthly_by)).distinct()
        return [month for (month,) in months_df.collect()]

    @contextmanager
    def replacing(
        self, df: DataFrame, in_date_order: bool = False
    ) -> Iterator[StagedWrite]:
        """Stage ``df`` and overwrite the table with it if the ``with`` block succeeds.

        Readers see the previous data until the commit. That data is then retained under
        ``_changes`` for the owner to restore or delete. Set ``in_date_order`` if the input is
        already sorted by date, to skip the shuffle by month.
        """
        self.recover()
        with self._staging(generate_unique_name(_REPLACEMENT_NAME)) as staging_dir:
            row_count = self._write(self._arranged(df, in_date_order), staging_dir)
            staged_df = self.spark.read.schema(self._stored_schema).parquet(
                staging_dir.path
            )
            yield StagedWrite(staged_df.drop(*self._partitions), row_count)
        self.create()

    def replace(self, df: DataFrame, in_date_order: bool = False) -> int:
        """Like ``replacing``, but commit immediately. Return the number of rows written."""
        with self.replacing(df, in_date_order) as staged_write:
            return staged_write.written

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        if self.folder.exists():
            self.replace(self._no_rows())
        self.create()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Replace existing rows that match ``df`` on ``keys``, and insert the remaining rows.

        Only the month partitions in ``df`` are rewritten, so a key must always map to the same
        month. In a table partitioned by load, each row must specify its ``load``: either that of
        the row it replaces or a new one.
        """

        def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return null_safe_join(
                existing_df, updates_df, keys, "left_anti"
            ).unionByName(updates_df)

        self._rewrite_months(df, merge, generate_unique_name("upsert"))

    def accumulate(self, df: DataFrame, keys: Sequence[str], change_id: str) -> None:
        """Add the metrics in ``df`` to the stored totals. Idempotent per ``change_id``."""
        sum_exprs = {
            name: f"CAST(sum({name}) AS {data_type.simpleString()})"
            for name, data_type in schemas.get_column_types(self.schema).items()
            if name not in keys
        }

        def merge(existing_df: DataFrame, delta_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(delta_df)
                .groupBy(*keys)
                .agg(*named_columns(**sum_exprs))
            )

        self._rewrite_months(df, merge, change_id)

    def recover(self) -> None:
        """Finish any interrupted commit. Jobs call this before a read-modify-write."""
        for name in (self._changes / "ready").names():
            self._apply(self._changes / "staged" / name)

    @scratch_scope()
    def _rewrite_months(
        self,
        df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str,
    ) -> None:
        """Merge ``df`` with the existing data in its month partitions, and overwrite them.

        Overwriting multiple partitions is not atomic, so the new data is first staged and marked
        ready. From then on, ``recover`` can finish the overwrite after a failure at any point.
        """
        self.recover()
        if (self._changes / "done" / change_id).exists():
            return
        if self.folder.exists():
            updates_df = materialize(df)
            existing_df = self.scan(month=self.months_of(updates_df)).drop(
                MONTH_PARTITION_COLUMN
            )
            df = merge(existing_df, updates_df.select(*existing_df.columns))
        with self._staging(change_id) as staging_dir:
            self._write(self._arranged(df), staging_dir)

    @contextmanager
    def _staging(self, change_id: str) -> Iterator[Location]:
        """Yield a staging directory that is committed if the ``with`` block succeeds."""
        with (self._changes / "staged").temporary_folder(
            change_id, keep_on_error=True
        ) as staging_dir:
            yield staging_dir
            (self._changes / "ready" / staging_dir.name).write()
            self._apply(staging_dir)

    def _apply(self, staging_dir: Location) -> None:
        """Commit the staged data, and mark the change ID in its directory name as done."""
        if (
            staging_dir.name.startswith(_REPLACEMENT_NAME)
            and staging_dir.exists()
            and self.folder.exists()
        ):
            self.folder.move_to(self._changes / "replaced" / staging_dir.name)
        if not self.folder.exists():
            staging_dir.move_to(self.folder)
        elif staging_dir.exists():
            staged_df = self.spark.read.schema(self._stored_schema).parquet(
                staging_dir.path
            )
            self._write(staged_df, self.folder, overwrite="dynamic")
        change_id = staging_dir.name.rpartition("-")[0]
        (self._changes / "ready" / staging_dir.name).move_to(
            self._changes / "done" / change_id
        )

    def _no_rows(self) -> DataFrame:
        columns = schemas.get_column_types(self._stored_schema).items()
        null_exprs = (
            f"CAST(NULL AS {data_type.simpleString()}) AS {name}"
            for name, data_type in columns
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _arranged(self, df: DataFrame, in_date_order: bool = False) -> DataFrame:
        """Select the columns to write and, for monthly tables, cluster the rows by month."""
        columns = self.schema.names + [
            name
            for name in self._partitions
            if name in df.columns and name != MONTH_PARTITION_COLUMN
        ]
        if not self.monthly_by:
            return df.selectExpr(*columns)
        df = df.selectExpr(
            *columns,
            f"{truncate_to_month(self.monthly_by)} AS {MONTH_PARTITION_COLUMN}",
        )
        # Unlike a plain repartition, a rebalance splits a skewed month across multiple tasks.
        return df if in_date_order else df.hint("rebalance", MONTH_PARTITION_COLUMN)

    def _write(
        self, df: DataFrame, target_dir: Location, overwrite: str = "static"
    ) -> int:
        partition_columns = [name for name in self._partitions if name in df.columns]
        df, get_row_count = observe_row_count(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.sort_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite)
        for column in self.looked_up_by:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
        writer.partitionBy(*partition_columns).parquet(target_dir.path)
        return get_row_count()


class AppendTable(Table):
    """A table that is appended to incrementally, with one partition per load.

    Each load is written to a staging directory and then renamed into the table, which makes the
    append atomic.
    """

    @property
    def _partitions(self) -> dict[str, DataType]:
        return {LOAD_PARTITION_COLUMN: schemas.STRING} | super()._partitions

    def loads(self) -> list[str]:
        """Return the IDs of the committed loads."""
        prefix = f"{LOAD_PARTITION_COLUMN}="
        return [
            name[len(prefix) :]
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def highest(self, column: str) -> int:
        """Return the maximum value of an ID column, floored at 0.

        IDs within a load never change, so the result is cached and later calls scan only new loads.
        """
        cache_file = self.folder / f"_highest_{column}.json"
        try:
            max_id, scanned_loads = json.loads(cache_file.read())
        except json.JSONDecodeError:
            max_id, scanned_loads = 0, []
        if new_loads := sorted(set(self.loads()) - set(scanned_loads)):
            max_id = max(
                max_id, self.scan(load=new_loads).agg(F.max(column)).first()[0] or 0
            )
            cache_file.write(json.dumps([max_id, scanned_loads + new_loads]).encode())
        return max_id

    def replacing(
        self, df: DataFrame, in_date_order: bool = False
    ) -> AbstractContextManager[StagedWrite]:
        return super().replacing(
            df.withColumn(
                LOAD_PARTITION_COLUMN, lit(generate_unique_name(LOAD_PARTITION_COLUMN))
            ),
            in_date_order,
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append ``df`` as one load and return the rows written. Idempotent per ``load_id``."""
        target_dir = (
            self.folder
            / f"{LOAD_PARTITION_COLUMN}={load_id or generate_unique_name(LOAD_PARTITION_COLUMN)}"
        )
        if target_dir.exists():
            return 0
        self.create()
        with (self._changes / "staged").temporary_folder(
            LOAD_PARTITION_COLUMN
        ) as staging_dir:
            row_count = self._write(self._arranged(df), staging_dir)
            if row_count:
                staging_dir.move_to(target_dir)
        return row_count

    def absent(
        self,
        df: DataFrame,
        keys: Sequence[str],
        load_ids: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table, or not in the given loads."""
        if not (self.loads() if load_ids is None else load_ids):
            return df
        return anti_join(
            df, self.read() if load_ids is None else self.read(load=load_ids), keys
        )

    def append_absent(
        self, df: DataFrame, keys: Sequence[str], load_id: str | None = None
    ) -> int:
        """Append only rows with new keys. Existing rows are kept, so reruns are idempotent."""
        return self.append(self.absent(df, keys), load_id)
