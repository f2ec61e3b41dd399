import base64
import random
from collections import Counter

import pytest

from skyledger.llm import queries
from skyledger.llm.quality import QualityRules, fit_compression_bands, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_edge_case_ids,
)
from tests.support import sort_rows, collect_sorted_rows, read_input_rows

BASE_QUALITY_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    encoded = (text or "").encode()
    words = [word.decode() for word in encoded.split()]
    lines = [line for line in encoded.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(byte in b"#*$%&|<>" for byte in encoded),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_base_metrics_match_reference_on_edge_case_rows(spark):
    half_repeated = " ".join(f"w{n}" for n in [*range(15), *range(45)])
    duplicate_lines = "a b\n \na b\n \na b\r\n<#>"
    rows, _ = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, duplicate_lines, "a b", "c a b c", half_repeated]
    )
    result_df = evaluate_quality(create_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", *BASE_QUALITY_COLUMNS) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert result_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []


def test_compression_bands_report_expected_rejection_reasons(spark, data_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_input_rows(data_dir, "labels") if row["quality"]
    }
    texts = (
        row["text"]
        for row in read_input_rows(data_dir, "documents")
        if row["doc_id"] in high_quality_ids
    )
    clean_text = next(text for text in texts if len(text) > 7000)[:7000]
    rng = random.Random(0)
    # Synthetic low-quality text: base64-encoded random bytes, and words that differ only by a counter.
    noise_text = " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(110)
    )
    repetitive_text = " ".join(f"click-here-for-offer-number-{n}" for n in range(150))
    texts_by_reason = {
        None: clean_text,
        "incompressible": noise_text,
        "repetitive": repetitive_text,
        "incompressible_chunks": f"{clean_text} {noise_text}",
        "repetitive_chunks": f"{clean_text} {repetitive_text}",
    }
    actual = collect_by_id(
        evaluate_quality(create_documents_df(spark, texts_by_reason.values()))
    )
    assert [actual[doc_id].reason for doc_id in range(len(texts_by_reason))] == list(
        texts_by_reason
    )


def test_compression_limits_decrease_with_length():
    lower_bounds, upper_bounds = QualityRules().limits([0, 300, 3000, 10**9])
    assert all(lower_bounds[1:] < lower_bounds[:-1]) and all(
        upper_bounds[1:] < upper_bounds[:-1]
    )


def test_fitted_bands_adapt_to_corpus_and_ignore_duplicates(spark):
    texts = [generate_text(n, 300) for n in range(150)]
    repetitive_text = generate_text("junk", 160).replace(" ", "****** ")
    docs_df = create_documents_df(
        spark,
        with_edge_case_ids([*texts, *[repetitive_text] * 400, *EDGE_CASE_TEXTS])[0],
    )

    actual = collect_by_id(
        evaluate_quality(docs_df, fit_compression_bands(docs_df)).filter(
            "doc_id BETWEEN 0 AND 150"
        )
    )

    assert [actual[doc_id].reason for doc_id in range(151)] == [None] * 150 + [
        "repetitive"
    ]
    empty_corpus_rules = fit_compression_bands(create_documents_df(spark, []))
    assert empty_corpus_rules.limits(3000) == pytest.approx(QualityRules().limits(3000))


def test_query_keeps_documents_labelled_high_quality(spark, data_dir):
    actual = collect_by_id(queries.quality(spark, data_dir))
    for row in read_input_rows(data_dir, "documents"):
        assert tuple(actual[row["doc_id"]])[1:7] == compute_expected_metrics(
            row["text"]
        )
    high_quality_rows = [
        actual[row["doc_id"]]
        for row in read_input_rows(data_dir, "labels")
        if row["quality"]
    ]
    assert all(row.kept for row in high_quality_rows if not row.base_failed)
    low_quality_rows = [
        actual[row["doc_id"]]
        for row in read_input_rows(data_dir, "labels")
        if not row["quality"]
    ]
    assert any(row.reason == "repetitive" for row in low_quality_rows)
