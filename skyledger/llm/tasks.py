"""Run NumPy code over DataFrame partitions in slices of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import lengths_to_offsets, run_offsets

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Sequence]

# Intermediate arrays take about 30x the size of a slice, and small ones fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22


class PackageBroadcast:
    """A broadcast variable for this package's objects, which a plain broadcast cannot unpickle.

    Each Python worker unpickles the object once and reuses it across tasks.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._slot = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self):
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]


def map_in_arrow(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Call ``mapInArrow``, lowering the session's Arrow batch size unless it is already set.

    Text data fills Spark's default 64 MB batches, and the JVM and Python each hold several copies
    of a batch. The setting is read at execution time, so it cannot be restored here.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Like ``map_in_arrow``, but ``func`` yields mappings of column name to any array type.

    The result has the columns in ``schema`` followed by the ``carried`` passthrough columns, which
    keep their types from ``df``.
    """
    output_schema = StructType(
        [*StructType.fromDDL(schema), *(df.schema[name] for name in carried)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return map_in_arrow(df, process_batches, output_schema)


def select_utf8_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes, and ``extra_cols``."""
    text = col("text").cast("string").cast("binary").alias("text")
    return docs.select(col("doc_id").cast("long"), text, *extra_cols)


def iter_text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(rows, texts)`` for slices of whole rows with about ``slice_bytes`` of text.

    Null texts are returned as empty bytes.
    """
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
        byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        bounds = run_offsets(byte_offsets // slice_bytes)
        for start, end in zip(bounds, bounds[1:]):
            yield batch[start:end], texts[start:end].to_pylist()


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Columns],
    schema: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to the texts, returning ``doc_id``, the ``schema`` columns and ``carried``."""

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for rows, texts in iter_text_slices(batches):
            yield batch_to_columns(rows) | func(texts)

    return map_batches(
        select_utf8_texts(docs, *carried),
        process_batches,
        f"doc_id long, {schema}",
        carried,
    )


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's columns keyed by name."""
    return dict(zip(batch.column_names, batch.columns))


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` without splitting groups; yield batches and group offsets.

    Unlike ``applyInArrow``, this handles thousands of small groups in one call.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(
            *(rows[key].to_numpy(zero_copy_only=False) for key in keys)
        )
        if len(offsets) > 2:
            yield rows[: offsets[-2]], offsets[:-1]
        if rows.num_rows:
            pending = [rows[offsets[-2] :]]
    for rows in pending:
        yield rows, np.array([0, rows.num_rows])


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
