import random

import pytest

from skyledger.llm.embedded_passages import embedded_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_duplicate_spans,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def collect_passage_ranges(spark, texts: list, width: int = 50) -> list[tuple]:
    return sorted(
        map(
            tuple, embedded_passages(create_documents_df(spark, texts), width).collect()
        )
    )


def test_duplicate_requires_full_window_match_in_earlier_document(spark):
    passage = generate_text("passage", 50)
    self_repeated = generate_text("own", 60)
    rewrapped = passage.upper().replace(" ", "\r\n", 7)
    texts = [
        f"1 {passage} 2",
        f"été {rewrapped} 3",
        f"4 {passage.rpartition(' ')[0]} 5",
        f"{self_repeated} 6 {self_repeated}",
    ]
    start = len("été ".encode())
    assert collect_passage_ranges(spark, texts) == [(1, start, start + len(rewrapped))]


@pytest.mark.parametrize("width", [3, 50])
def test_excerpts_duplicates_and_edge_cases_match_brute_force(spark, width):
    rng = random.Random(0)
    source = generate_text("source", 400)

    def make_text_with_excerpt(seed: int) -> str:
        start = rng.randrange(350)
        excerpt = replace_random_words(source, seed, seed % 3).split()[start:][
            : rng.randint(40, 160)
        ]
        return " ".join(
            [generate_text(seed, seed % 30), *excerpt, generate_text(-seed, seed % 4)]
        )

    texts = [
        *map(make_text_with_excerpt, range(120)),
        *[source] * 40,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 70,
    ]
    assert collect_passage_ranges(spark, texts, width) == find_duplicate_spans(
        dict(enumerate(texts)), width
    )


@pytest.mark.parametrize("texts", [[], [None, "", "too short", "too short"]])
def test_input_without_full_windows_returns_no_rows(spark, texts):
    assert collect_passage_ranges(spark, texts) == []
