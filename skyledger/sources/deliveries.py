"""Ingestion of raw ZIP archives and CSV files whose headers vary between files.

Spark's CSV source cannot read ZIP files or match each file's columns by name. A delivery is
therefore represented as a table with one row per file, holding either the file's ``content`` or the
``path`` to stream it from. Python only decompresses the text and splits it into blocks of records.
The blocks are materialized so that a large file can be processed across the cluster, and their
fields are parsed in the JVM.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from urllib.parse import unquote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from skyledger.functions.expressions import with_columns, named_columns, quoted
from skyledger.functions.parsing import split_csv_record
from skyledger.operators.joins import broadcast_if_small
from skyledger.parallel import ensure_min_parallelism, get_shuffle_partitions
from skyledger.schemas import BIGINT, INT, STRING, schema
from skyledger.sources import unpacking
from skyledger.sources.locations import Location
from skyledger.sources.scratch import materialize

cloudpickle.register_pickle_by_value(unpacking)

# Small enough that a Spark batch of a few thousand blocks fits well within task memory.
BLOCK_RECORDS = 128
DEFAULT_SPLIT_BYTES = 64 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_IS_STATUS_OK = f"status = {quoted(unpacking.OK)}"

_MEMBERS_SCHEMA = schema(
    source=STRING,
    member_position=INT,
    member_name=STRING,
    status=STRING,
    header=STRING,
    sample=ArrayType(STRING),
)

_BLOCKS_SCHEMA = schema(
    source=STRING,
    part=BIGINT,
    header=STRING,
    block=ArrayType(schema(line=BIGINT, record=STRING)),
    status=STRING,
    lines=BIGINT,
    records=BIGINT,
    replaced_chars=BIGINT,
)


def read_archive_folder(spark: SparkSession, directory: str) -> DataFrame:
    """List the ZIP files in a directory by ``archive_name``, raising if there are none."""
    if not Location(spark, directory).exists():
        raise FileNotFoundError(f"archive folder not found: {directory}")
    files = _read_binary_files(spark, directory, "*.zip")
    if not files.inputFiles():
        raise FileNotFoundError(f"no ZIP files in {directory}")
    return _with_empty_files(files).withColumnRenamed("name", "archive_name")


def read_monthly_folder(
    spark: SparkSession,
    directory: str,
    multiline: bool = True,
    part_bytes: int = DEFAULT_SPLIT_BYTES,
) -> DataFrame:
    """List the CSV files in a directory by ``file_name``. The result may be empty.

    Disable ``multiline`` if no value contains a line break. Files are then read in splits of
    ``part_bytes``.
    """
    files = _with_empty_files(_read_binary_files(spark, directory, "*.csv"))
    return _as_monthly_files(files, None if multiline else part_bytes)


def stream_monthly_folder(
    spark: SparkSession,
    directory: str,
    files_per_batch: int = 10_000,
    multiline: bool = True,
) -> DataFrame:
    """Stream the CSV files in a directory as they arrive. Spark skips zero-byte files."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(
        directory, pathGlobFilter="*.csv", maxFilesPerTrigger=files_per_batch
    )
    return _as_monthly_files(
        _select_file_metadata(files), None if multiline else DEFAULT_SPLIT_BYTES
    )


def list_archive_members(archives: DataFrame, sample_rows: int) -> DataFrame:
    """Return one row per CSV member with its header and first records.

    An archive with no CSV members produces a single status row.
    """
    describe_members = partial(unpacking.archive_members, sample_rows)
    return with_columns(
        _flat_map_files(archives, "archive_name", describe_members, _MEMBERS_SCHEMA),
        header=split_csv_record("header"),
        sample=f"transform(sample, record -> {split_csv_record('record')})",
    ).withColumnRenamed("source", "archive_name")


class Delivery:
    """A batch of source files, read once and materialized. A file with an error yields no records."""

    def __init__(self, blocks: DataFrame, header_name_expr: str = "name"):
        """``header_name_expr`` is a SQL expression that normalizes a header ``name`` for lookup."""
        observation = Observation()
        self._blocks = materialize(
            blocks.observe(observation, *named_columns(parts="count(status)"))
        )
        self._part_count = observation.get["parts"]
        self._header = (
            f"transform({split_csv_record('header')}, name -> {header_name_expr})"
        )

    @property
    def files(self) -> DataFrame:
        """The ``status``, ``header``, ``records`` and ``replaced_chars`` of each ``source``."""
        file_stats = self._parts.groupBy("source").agg(
            *named_columns(
                status=f"coalesce(max(IF({_IS_STATUS_OK}, NULL, status)), max(status))",
                header="max(header)",
                records="sum(records)",
                replaced_chars="coalesce(sum(replaced_chars), 0)",
            )
        )
        return with_columns(
            file_stats, header=self._header, records=f"IF({_IS_STATUS_OK}, records, 0)"
        )

    def records(
        self, headers: Sequence[str], column_names: Sequence[str], where: str = "true"
    ) -> DataFrame:
        """Parse records into ``source``, ``line_number`` and the string columns ``column_names``.

        Each column is read from the corresponding entry of ``headers``; empty and missing fields
        are null. ``where`` is a SQL predicate that filters files by their ``header``.
        """
        window_template = "OVER (PARTITION BY source ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
        valid_parts = self._parts.selectExpr(
            "source",
            "part",
            f"coalesce(sum(lines) {window_template.format('1 PRECEDING')}, 0) AS lines_before",
            f"bool_and({_IS_STATUS_OK}) {window_template.format('UNBOUNDED FOLLOWING')} AS is_sound",
        ).where("is_sound")
        headers_expr = f"array({', '.join(map(quoted, headers))})"
        blocks = (
            ensure_min_parallelism(self._blocks.where("status IS NULL"))
            .join(broadcast_if_small(valid_parts, self._part_count), ["source", "part"])
            .withColumn("header", expr(self._header))
            .where(where)
        )
        indexed_blocks = with_columns(
            blocks,
            at=f"transform({headers_expr}, name -> array_position(header, name) - 1)",
        )
        records = indexed_blocks.selectExpr(
            "source", "lines_before", "at", "inline(block)"
        )
        field_exprs = {
            name: f"nullif(get(fields, int(at[{i}])), '')"
            for i, name in enumerate(column_names)
        }
        return with_columns(records, fields=split_csv_record("record")).select(
            "source", *named_columns(line_number="lines_before + line", **field_exprs)
        )

    @property
    def _parts(self) -> DataFrame:
        return self._blocks.where("status IS NOT NULL")


def unpack_archives(archives: DataFrame) -> Delivery:
    """Read the first ``.csv`` member of each archive into a ``Delivery``."""
    read_blocks = partial(unpacking.archive_blocks, BLOCK_RECORDS)
    return Delivery(
        _flat_map_files(archives, "archive_name", read_blocks, _BLOCKS_SCHEMA)
    )


def unpack_files(files: DataFrame, header_name_expr: str = "name") -> Delivery:
    """Read CSV files into a ``Delivery``."""
    return Delivery(read_file_blocks(files), header_name_expr)


def read_file_blocks(files: DataFrame) -> DataFrame:
    """Read CSV files into record blocks, plus a summary row with the ``status`` of each split."""
    return _flat_map_files(
        files,
        "file_name",
        partial(unpacking.text_blocks, BLOCK_RECORDS),
        _BLOCKS_SCHEMA,
    )


def _flat_map_files(
    files: DataFrame,
    name: str,
    func: Callable[..., Iterable[dict]],
    output_schema: StructType,
) -> DataFrame:
    if "content" in files.columns:
        input_df = files.selectExpr(f"{name} AS source", "binary(content) AS content")
    else:
        columns = [f"{name} AS source", "path"]
        if "part_bytes" in files.columns:
            last_part_expr = "coalesce((length - 1) DIV part_bytes, 0)"
            columns += ["part_bytes", f"explode(sequence(0, {last_part_expr})) AS part"]
        # Repartition because these metadata rows are tiny, so Spark would read all files in one task.
        input_df = files.selectExpr(*columns).repartition(
            get_shuffle_partitions(files.sparkSession)
        )
    return input_df.mapInArrow(
        partial(unpacking.expand_files, func, to_arrow_schema(output_schema)),
        output_schema,
    )


def _read_binary_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(directory, pathGlobFilter=pattern)
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    """Select file metadata without reading the content, which Spark limits to 2 GB."""
    return files.selectExpr(
        "substring_index(path, '/', -1) AS name",
        "_metadata.file_path AS path",
        "length",
        "modificationTime AS modified",
    )


def _with_empty_files(files: DataFrame) -> DataFrame:
    """Return file metadata, adding name-only rows for the empty files Spark lists but skips."""
    file_names = [unquote(uri.rpartition("/")[2]) for uri in files.inputFiles()]
    listed_files = files.sparkSession.createDataFrame(
        pd.DataFrame({"name": file_names}), "name string"
    )
    scanned_files = _select_file_metadata(files)
    return scanned_files.unionByName(
        listed_files.join(scanned_files, "name", "left_anti"), allowMissingColumns=True
    )


def _as_monthly_files(files: DataFrame, part_bytes: int | None) -> DataFrame:
    files_with_split_size = files.withColumn("part_bytes", lit(part_bytes).cast("long"))
    return files_with_split_size.withColumnRenamed("name", "file_name")
