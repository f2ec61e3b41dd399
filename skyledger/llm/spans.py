"""Remove byte ranges from documents."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from skyledger.llm.tasks import (
    Batches,
    Columns,
    batch_to_columns,
    map_batches,
    iter_text_slices,
    select_utf8_texts,
)
from skyledger.operators.joins import broadcast_if_small

_RESULT_SCHEMA = """
    doc_id long, n_bytes long, n_removed long,
    spans array<struct<start: long, end: long>>, kept binary
"""


def with_parts(
    docs: DataFrame, parts: DataFrame, how: str = "inner", count: int | None = None
) -> DataFrame:
    """Add a ``parts`` column holding each document's rows from ``parts`` as a sorted array.

    Tasks can then slice the parts out of the text; one row per part would duplicate the whole text.
    If the row ``count`` of ``parts`` is given and small, they are broadcast to avoid shuffling texts.
    """
    fields = [column for column in parts.columns if column != "doc_id"]
    parts_col = sort_array(collect_list(struct(*fields))).alias("parts")
    parts_by_doc = parts.groupBy("doc_id").agg(parts_col)
    if count is not None:
        parts_by_doc = broadcast_if_small(parts_by_doc, count * len(fields))
    return docs.join(parts_by_doc, "doc_id", how)


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    passthrough_cols: Sequence[str] = (),
    count: int | None = None,
) -> DataFrame:
    """Remove ranges (``doc_id``, ``start``, ``end``) from the documents' UTF-8 bytes.

    Returns each document's ``spans``, with adjacent or overlapping ones merged, and its remaining
    bytes in ``kept``, followed by ``passthrough_cols``. A null text has zero bytes and a null
    ``kept``. ``count`` is the number of ranges, if known.
    """
    ranges = spans.select("doc_id", "start", "end")
    docs_with_spans = with_parts(
        select_utf8_texts(docs, *passthrough_cols), ranges, "left", count
    )
    return map_batches(
        docs_with_spans, _remove_spans_in_batches, _RESULT_SCHEMA, passthrough_cols
    )


def _remove_spans_in_batches(batches: Batches) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        spans = [_merge_spans(parts or ()) for parts in rows["parts"].to_pylist()]
        kept_texts = list(map(_bytes_outside_spans, texts, spans))
        null_mask = rows["text"].is_null().to_pylist()
        yield batch_to_columns(rows) | {
            "n_bytes": list(map(len, texts)),
            "n_removed": [
                len(text) - len(kept) for text, kept in zip(texts, kept_texts)
            ],
            "spans": spans,
            "kept": [
                None if is_null else kept
                for is_null, kept in zip(null_mask, kept_texts)
            ],
        }


def _merge_spans(spans: Iterable[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _bytes_outside_spans(text: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))
