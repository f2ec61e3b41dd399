"""Corpus table schemas and reader, and deduplication of documents by ``doc_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from skyledger.sources.datasets import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def deduplicate_by_id(docs: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """Return ``doc_id`` and ``columns``, with one row per id.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the one
    with the greatest ``columns`` values is kept. The ids are checked for duplicates first, which
    avoids shuffling the texts when they are already unique.
    """
    valid_docs = docs.select(col("doc_id").cast("long"), *columns).filter(
        "doc_id IS NOT NULL"
    )
    if valid_docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return valid_docs
    deduplicated = valid_docs.groupBy("doc_id").agg(
        F.max(struct(*columns)).alias("row")
    )
    return deduplicated.select("doc_id", "row.*")
