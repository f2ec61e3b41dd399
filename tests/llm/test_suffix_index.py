import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.spans import remove_spans
from skyledger.llm.suffix_index import SuffixIndex, remove_repeated_substrings
from skyledger.llm.suffixes import find_repeated_windows, sample_suffixes
from skyledger.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_edge_case_ids,
)
from tests.support import stopping_at, read_input_rows


def brute_force_substring_dedup(texts: dict, length: int) -> dict:
    """Return the removed spans and retained bytes for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    starts = {doc_id: range(len(text) - length + 1) for doc_id, text in encoded.items()}
    window_counts = Counter(
        text[offset : offset + length]
        for doc_id, text in encoded.items()
        for offset in starts[doc_id]
    )
    expected = {}
    for doc_id, text in encoded.items():
        removal_mask = bytearray(len(text))
        for offset in starts[doc_id]:
            if window_counts[text[offset : offset + length]] > 1:
                removal_mask[offset : offset + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        expected[doc_id] = [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], retained_bytes
    return expected


def collect_dedup_results(df) -> dict:
    return {
        doc_id: (list(map(tuple, row.spans)), row.kept)
        for doc_id, row in collect_by_id(df).items()
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"ab", b"aaaaaaa", b"abcabcabc"]), max_size=30)
    )
)
def test_sampled_suffixes_cover_every_repeated_window(fragment_lists):
    texts = [b"".join(fragments) for fragments in fragment_lists] or [b""]
    length = 20
    entries = sample_suffixes(texts, length, 8)
    rows = list(
        zip(
            *(
                entries[name].tolist()
                for name in ("text", "start", "windows", "repeats")
            )
        )
    )
    segments = [
        texts[text_index][start : start + n_windows + length - 1]
        for text_index, start, n_windows, _ in rows
    ]
    segment_counts = Counter()
    lead_by_segment = dict(zip(segments, entries["lead"]))
    for segment, row in zip(segments, rows):
        segment_counts[segment] += row[-1]
    runs = [
        (segment, 0, len(segment) - length)
        for segment, count in segment_counts.items()
        if count > 1
    ]
    if distinct_segments := list(lead_by_segment):
        repeated_ranges = find_repeated_windows(
            distinct_segments, np.array(list(lead_by_segment.values())), length
        )
        runs += [
            (distinct_segments[index], first, last)
            for index, first, last in zip(*repeated_ranges)
        ]
    actual = {
        (text_index, start + offset)
        for segment, (text_index, start, n_windows, repeats) in zip(segments, rows)
        for run_segment, first, last in runs
        if run_segment == segment
        for offset in range(first, (repeats - 1) * n_windows + last + 1)
    }
    windows = {
        (text_index, offset): text[offset : offset + length]
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    }
    window_counts = Counter(windows.values())
    assert actual == {
        position for position, window in windows.items() if window_counts[window] > 1
    }


@pytest.mark.parametrize("filler", "-= *#.")
def test_separator_lines_and_periodic_text_produce_few_suffixes(filler):
    for pattern in (filler, f"a{filler}", f"a{filler}b ", f"{filler * 60}\n"):
        assert len(sample_suffixes([pattern.encode() * 5000], 400, 32)["start"]) < 10


def test_removes_all_occurrences_of_repeated_400_byte_substrings(spark):
    passage = generate_text("passage", 200)[:400]
    short_passage = generate_text("short", 200)[:399]
    rows, texts_by_id = with_edge_case_ids(
        [
            f"1{passage}2",
            f"3{passage}",
            f"4{short_passage}5",
            f"6{short_passage}7",
            f"{generate_text('own', 90)}|{generate_text(1, 50)}|{generate_text('own', 90)}",
            *(f"{letter}{generate_text('fr', 80, 'fr')}{letter}" for letter in "éè"),
            passage[:200],
            passage[200:],
            "y" * 400,
            "z" * 401,
            *(
                replace_random_words(generate_text("base", 400), n, n % 3)
                for n in range(20)
            ),
            *EDGE_CASE_TEXTS,
        ]
    )
    assert collect_dedup_results(
        remove_repeated_substrings(create_documents_df(spark, rows))
    ) == brute_force_substring_dedup(texts_by_id, 400)


def test_removes_long_duplicates_spanning_multiple_slices_of_a_task(spark):
    texts = [f"{n}{generate_text(n % 2, 80_000)}{n}" for n in range(6)]
    with overriding(spark, {"spark.sql.shuffle.partitions": "1"}):
        actual = collect_dedup_results(
            remove_repeated_substrings(
                create_documents_df(spark, texts, partitions=1), batches=1
            )
        )
    assert actual == {
        n: ([(1, len(text) - 1)], b"%d%d" % (n, n)) for n, text in enumerate(texts)
    }


def test_equal_size_levels_merge_and_recover_from_interrupted_commit(spark, tmp_path):
    texts = dict(
        enumerate(
            replace_random_words(generate_text(n % 4, 60), n, 6) for n in range(36)
        )
    )
    docs_df = create_documents_df(spark, texts.items())
    level_sizes = []
    for batch in range(6):
        index = SuffixIndex(spark, tmp_path, 40, 12)
        batch_df = docs_df.filter(f"doc_id DIV 6 = {batch}")
        if batch == 3:
            with stopping_at(SuffixIndex, "_commit"):
                index.add(batch_df)
        index.add(batch_df)
        level_sizes.append(list(index.levels.values()))
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2]]

    part_files = sorted((tmp_path / next(iter(index.levels))).glob("*.parquet"))
    sort_keys = [
        row.head
        for part_file in part_files
        for row in spark.read.parquet(str(part_file)).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)
    spans_df = index.repeated_spans(docs_df, max_variants=2)
    assert collect_dedup_results(
        remove_spans(docs_df, spans_df)
    ) == brute_force_substring_dedup(texts, 40)
    with pytest.raises(ValueError, match="this index has"):
        SuffixIndex(spark, tmp_path)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_substrings(create_documents_df(spark, []), batches=2).collect()
        == []
    )


def test_query_matches_brute_force_on_stored_documents(spark, small_data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_input_rows(small_data_dir, "documents")
    }
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert collect_by_id(queries.repeated_bytes(spark, small_data_dir)) == {
        doc_id: (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force_substring_dedup(
            texts, 400
        ).items()
    }
