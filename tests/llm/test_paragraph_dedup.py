from itertools import groupby

import numpy as np

from skyledger.llm import queries
from skyledger.llm.paragraph_dedup import LshBanding, dedup_paragraphs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    find_duplicate_spans,
    create_documents_df,
    replace_random_words,
    generate_text,
    shingles,
    find_similar_pairs,
    smallest_reachable,
    with_edge_case_ids,
)
from tests.support import assert_proportion_close, read_input_rows


def brute_force_paragraph_dedup(texts: dict, min_words: int = 30) -> dict:
    lines = {
        (doc_id, line_no): line
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
    }
    shingle_sets = {
        key: line_shingles
        for key, line in lines.items()
        if (line_shingles := shingles(line))
    }
    canonical_keys = smallest_reachable(shingle_sets, find_similar_pairs(shingle_sets))
    removed_lines = set()
    for (doc_id, is_duplicate), run in groupby(
        shingle_sets, lambda key: (key[0], canonical_keys[key] != key)
    ):
        run_keys = list(run)
        if (
            is_duplicate
            and sum(len(lines[key].encode().split()) for key in run_keys) >= min_words
        ):
            removed_lines |= {
                (doc_id, line_no)
                for line_no in range(run_keys[0][1], run_keys[-1][1] + 1)
            }
    duplicate_offsets = {
        (doc_id, offset)
        for doc_id, start, end in find_duplicate_spans(texts, 50)
        for offset in range(start, end)
    }

    def remove_duplicates(doc_id: int, text: str) -> str:
        retained_bytes, line_no = bytearray(), 0
        for offset, byte in enumerate(text.encode()):
            if (doc_id, line_no) not in removed_lines and (
                doc_id,
                offset,
            ) not in duplicate_offsets:
                retained_bytes.append(byte)
            line_no += byte == ord("\n")
        return retained_bytes.decode()

    return {
        doc_id: text and remove_duplicates(doc_id, text)
        for doc_id, text in texts.items()
    }


def collect_texts_by_id(df) -> dict:
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


def test_lsh_collision_rate_matches_tuned_probability():
    banding = LshBanding.tuned(0.8, 0.999)
    n_pairs = 4000
    assert (
        banding.collision_chance(0.8) >= 0.999 and banding.collision_chance(0.2) < 0.05
    )
    hashes = np.random.default_rng(0).integers(0, 2**64, (n_pairs, 50), np.uint64)
    starts = 45 * np.arange(n_pairs)
    left_keys, right_keys = (
        banding.keys(subset.ravel(), starts)
        for subset in (hashes[:, :45], hashes[:, 5:])
    )
    assert_proportion_close(
        (left_keys == right_keys).sum(), left_keys.size, 0.8**banding.rows
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.997


def test_removes_only_later_occurrences_of_passages(spark):
    passage = generate_text("passage", 70)
    heading = "See also"
    two_lines = f"{generate_text('a', 20)}\n\n{generate_text('b', 20)}"
    texts = [
        f"{heading}\n{generate_text(0, 40)}\n{passage}\n{generate_text(1, 9)}\n{two_lines}",
        f"{heading}\nété\n{replace_random_words(passage, 1, 1).upper()}\n{generate_text(2, 40)}",
        f"{two_lines}\n{replace_random_words(passage, 2, 12)}",
    ]
    actual = collect_by_id(dedup_paragraphs(create_documents_df(spark, texts)))
    assert actual[0].text == texts[0] and actual[0].spans == []
    assert actual[1].text == f"{heading}\nété\n{generate_text(2, 40)}"
    assert actual[1].spans[0].start == len(f"{heading}\nété\n".encode())
    assert actual[2].text == replace_random_words(passage, 2, 12)


def test_removes_duplicate_passage_inside_paragraph(spark):
    passage = generate_text("passage", 51)
    before = generate_text("before", 200)
    after = generate_text("after", 200)
    texts = [
        f"{generate_text(0, 90)} one {passage} two {generate_text(1, 90)}",
        f"{before} {passage} {after}",
    ]
    actual = collect_texts_by_id(dedup_paragraphs(create_documents_df(spark, texts)))
    assert actual == {0: texts[0], 1: f"{before}  {after}"}


def test_skewed_buckets_and_edge_cases_match_brute_force(spark):
    shared_passage = generate_text("common", 110)
    texts = [
        f"{generate_text(n, 35)}\n{replace_random_words(shared_passage, n, n % 4)}\n{generate_text(n % 7, 31)}"
        for n in range(150)
    ]
    rows, texts_by_id = with_edge_case_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            f"{generate_text('own', 40)}\n" * 3,
        ]
    )
    result_df = dedup_paragraphs(create_documents_df(spark, rows), part_shingles=4000)
    assert collect_texts_by_id(result_df) == brute_force_paragraph_dedup(texts_by_id)


def test_empty_input_returns_no_rows(spark):
    assert dedup_paragraphs(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_stored_documents(spark, small_data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_input_rows(small_data_dir, "documents")
    }
    assert collect_texts_by_id(
        queries.deduplicated_paragraphs(spark, small_data_dir)
    ) == brute_force_paragraph_dedup(texts)
