"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return only the ``documents`` columns,
with one row per id as defined by ``deduplicate_by_id``. Every stage accepts an empty table. ``run``
materializes each result before the next stage reads it, so losing an executor only triggers
recomputation within the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.documents import (
    DOCUMENT_COLUMNS,
    deduplicate_by_id,
    read_corpus_table,
)
from skyledger.llm.jaccard_join import jaccard_join
from skyledger.llm.language_id import filter_by_language, fit_language_profiles
from skyledger.llm.packing import pack_documents, resolve_tokenizer_path
from skyledger.llm.paragraph_dedup import dedup_paragraphs
from skyledger.operators.joins import broadcast_if_small
from skyledger.sources.scratch import lean_scope, materialize, superseding


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mostly in one labelled language or that contain no letters."""
    docs = _deduplicate_documents(docs)
    return filter_by_language(docs, fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster of exact and near duplicates, and all texts with no words."""
    docs = _deduplicate_documents(docs)
    return _exclude_documents(
        docs, jaccard_join(docs, count_links=False).filter("doc_id <> component_id")
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, recompute ``n_chars`` and drop documents this leaves blank."""
    deduplicated = dedup_paragraphs(docs, carried=("lang", "source", "n_chars"))
    return deduplicated.filter(r"n_removed = 0 OR text RLIKE '\\S'").selectExpr(
        "doc_id",
        "text",
        "lang",
        "source",
        "IF(n_removed = 0, n_chars, length(text)) AS n_chars",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark table in ``sf_dir`` by 5% or more."""
    docs = _deduplicate_documents(docs)
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, contamination.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return each chunk with its token ids and position in a sequence."""
    return pack_documents(docs, resolve_tokenizer_path()).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, keeping only the final result in scratch."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with superseding() as checkpoint:
        for _, stage in intermediate_stages:
            with lean_scope(spark):
                docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, DOCUMENT_COLUMNS[1:])


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. Texts are shuffled only if there are too many ids to broadcast."""
    excluded_ids = broadcast_if_small(excluded.select("doc_id"), excluded.count())
    return docs.join(excluded_ids, "doc_id", "left_anti")
