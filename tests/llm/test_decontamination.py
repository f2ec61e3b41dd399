import hashlib
import re
from collections import defaultdict

from skyledger.llm import queries
from skyledger.llm.decontamination import find_contamination
from skyledger.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_edge_case_ids,
)
from tests.support import settings, read_input_rows

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(texts_by_id: dict, items: list[tuple]) -> dict:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, min(len(words), 1))):
            items_by_ngram[tuple(words[start : start + 13])].add(item_id)
    expected = {}
    for doc_id, text in texts_by_id.items():
        words = tokenize_words(text)
        matched_positions = set()
        matched_items = set()
        for size in set(map(len, items_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions |= set(range(start, start + size))
                    matched_items |= item_ids - {None}
        expected[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_items),
            0 < len(matched_positions) >= len(words) / 20,
        )
    return expected


def outcomes(df) -> dict:
    return {doc_id: tuple(row)[1:] for doc_id, row in collect_by_id(df).items()}


def test_matches_brute_force_for_all_ngram_sizes(spark):
    long_item = generate_text("long item", 30)
    single_ngram_item = generate_text("exact item", 13)
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (2, single_ngram_item),
        (3, "Two words"),
        (4, "one"),
    ]
    items += [(5, "la " * 14), (6, None), (7, "?!"), (8, "ÇÖDÉ")]
    items += [(None, "five words without an id")]
    rows, texts_by_id = with_edge_case_ids(
        [
            long_item.upper().replace(" ", ",\n"),
            " ".join(long_item.split()[3:15]),
            f"{single_ngram_item} {generate_text(1, 247)}",
            f"{generate_text(2, 248)} {single_ngram_item}",
            " ".join(reversed(single_ngram_item.split())),
            "two-words, two WORDS; twowords two",
            "five words without an id",
            *EDGE_CASE_TEXTS,
        ]
    )
    result_df = find_contamination(
        create_documents_df(spark, rows),
        spark.createDataFrame(items, BENCHMARK_ITEM_SCHEMA),
    )
    assert outcomes(result_df) == brute_force_contamination(texts_by_id, items)
    assert [outcomes(result_df)[doc_id][-1] for doc_id in range(5)] == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_lower_containment_threshold_finds_fuzzy_match_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    words = [f"w{n}" for n in range(13)]
    texts = [
        " ".join("x" if n in edit_positions else words[n] for n in range(13))
        for edit_positions in ({6}, {3, 9})
    ]
    benchmark_df = spark.createDataFrame([(1, " ".join(words))], BENCHMARK_ITEM_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_contamination(
            create_documents_df(spark, texts), benchmark_df, min_containment=0.6
        )
    assert outcomes(result_df) == {0: (13, 13, [1], True), 1: (13, 0, [], False)}


def test_handles_empty_documents_or_benchmark(spark):
    result_df = find_contamination(
        create_documents_df(spark, ["a b"]),
        spark.createDataFrame([], BENCHMARK_ITEM_SCHEMA),
    )
    assert outcomes(result_df) == {0: (2, 0, [], False)}
    benchmark_df = spark.createDataFrame([(1, "a b")], BENCHMARK_ITEM_SCHEMA)
    assert (
        find_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )


def test_contamination_query_matches_brute_force(spark, data_dir):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_input_rows(data_dir, "documents")
    }
    items = [
        (row["item_id"], row["text"]) for row in read_input_rows(data_dir, "benchmark")
    ]

    def hash_item_ids(item_ids: list) -> str:
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    assert outcomes(queries.contamination(spark, data_dir)) == {
        doc_id: (
            num_words,
            num_matched_words,
            len(item_ids),
            hash_item_ids(item_ids),
            is_contaminated,
        )
        for doc_id, (
            num_words,
            num_matched_words,
            item_ids,
            is_contaminated,
        ) in brute_force_contamination(texts_by_id, items).items()
    }
