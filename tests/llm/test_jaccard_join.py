from collections import Counter

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.divide_skip import InvertedIndex
from skyledger.llm.jaccard_join import jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    shingles,
    find_similar_pairs,
    smallest_reachable,
    with_edge_case_ids,
)
from tests.support import read_input_rows


def assert_matches_brute_force(result_df, texts: dict, percent: int = 80):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = find_similar_pairs(shingle_sets, percent)
    components = smallest_reachable(shingle_sets, edges)
    degrees = Counter(sum(edges, ()))
    actual = collect_by_id(result_df)
    assert {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in actual.items()
    } == {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    }
    if "n_links" in result_df.columns:
        assert {doc_id: row.n_links for doc_id, row in actual.items()} == {
            d: degrees[d] for d in shingle_sets
        }


def make_near_duplicate_texts() -> list[str]:
    """Return near-duplicate clusters, a chain of successive edits, and texts sharing only a passage."""
    base = generate_text("base", 120)
    chain = [generate_text("chain", 100)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    return [
        *(replace_random_words(base, n, n % 4) for n in range(120)),
        *chain,
        *(
            f"{generate_text('passage', 60)} {generate_text(n, 2 + n)}"
            for n in range(30)
        ),
        base.upper(),
        # Copies with an added suffix that match each other, only their original, or nothing.
        *(f"{generate_text('stamped', 50)} stamp{n % 12}" for n in range(15)),
        *(
            f"{generate_text('original', 54)} {generate_text(('tail', n), 12 * (n > 0))}"
            for n in range(12)
        ),
        *(
            f"{generate_text('orphaned', 54)} {generate_text(('end', n), 12)}"
            for n in range(12)
        ),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(seed):
    rng = np.random.default_rng(seed)
    sets = [np.unique(rng.zipf(1.3, rng.integers(1, 60))) for _ in range(700)]
    index = InvertedIndex(sets)
    for query in sets[:15]:
        min_overlap, id_limit = int(rng.integers(1, len(query) + 1)), int(
            rng.integers(1, 701)
        )
        overlaps = {
            n: len(np.intersect1d(query, candidate))
            for n, candidate in enumerate(sets[:id_limit])
        }
        actual = dict(
            zip(
                *(
                    array.tolist()
                    for array in index.search(query, min_overlap, id_limit)
                )
            )
        )
        assert actual == {
            n: overlap for n, overlap in overlaps.items() if overlap >= min_overlap
        }


def test_splitting_groups_into_many_tiles_preserves_all_links(spark):
    rows, texts_by_id = with_edge_case_ids(
        [*make_near_duplicate_texts(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    assert_matches_brute_force(
        jaccard_join(create_documents_df(spark, rows), part_shingles=4000), texts_by_id
    )


def test_components_are_exact_when_link_counting_is_disabled(spark):
    texts = make_near_duplicate_texts()
    result_df = jaccard_join(
        create_documents_df(spark, texts), 5, 70, count_links=False, part_shingles=4000
    )
    assert_matches_brute_force(result_df, dict(enumerate(texts)), percent=70)


def test_similarity_threshold_is_inclusive(spark):
    first, second = ([f"{letter}{n}" for n in range(104)] for letter in "ab")
    texts = [" ".join(words) for words in (first, first[:84], second, second[:83])]
    actual = collect_by_id(jaccard_join(create_documents_df(spark, texts)))
    assert [actual[doc_id].component_id for doc_id in range(4)] == [0, 0, 2, 3]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_stored_documents(spark, small_data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_input_rows(small_data_dir, "documents")
    }
    assert_matches_brute_force(queries.near_duplicates(spark, small_data_dir), texts)
