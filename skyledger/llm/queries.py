"""Corpus queries over the tables in a data directory, each a function of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import named_columns
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.documents import read_corpus_table
from skyledger.llm.jaccard_join import jaccard_join
from skyledger.llm.language_id import identify_languages, fit_language_profiles
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.packing import pack_documents, resolve_tokenizer_path
from skyledger.llm.paragraph_dedup import dedup_paragraphs
from skyledger.llm.pseudo_likelihood import score_documents, train_masked_model
from skyledger.llm.quality import fit_compression_bands, evaluate_quality
from skyledger.llm.suffix_index import remove_repeated_substrings

# Hold out a third of the documents from training so that accuracy can be measured on them.
_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 3 = 1"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of matches."""
    return jaccard_join(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk in 2,048-token packed sequences."""
    return pack_documents(
        _read_documents(spark, data_dir), resolve_tokenizer_path()
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes, and hash the remaining text."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        *("doc_id", "n_bytes", "n_removed"),
        *named_columns(n_spans="bigint(size(spans))", kept_sha256="sha2(kept, 256)"),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in each document and the most restrictive one."""
    return scan_licenses(_read_documents(spark, data_dir))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's word statistics and compression ratios against the corpus."""
    docs = _read_documents(spark, data_dir)
    quality_df = evaluate_quality(docs, fit_compression_bands(docs))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        *named_columns(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256)",
        ),
        "contaminated",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages using profiles fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(f"NOT {_IS_HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} held_out", "lang_pred", "score", "languages"
    )


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier ones from each document, and report the removals."""
    return dedup_paragraphs(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
