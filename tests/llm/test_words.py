from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.arrays import from_list_array
from skyledger.llm.components import connected_components
from skyledger.llm.documents import deduplicate_by_id
from skyledger.llm.shared_hashes import count_shared_hashes
from skyledger.llm.tasks import rebatch_by_group
from skyledger.llm.words import Words, shingle_sets
from tests.llm.corpus import (
    create_documents_df,
    shingles,
    smallest_reachable,
    with_edge_case_ids,
)

TEXTS_STRATEGY = st.lists(st.text("aAb \n\té\x00", max_size=60), max_size=6)


@given(TEXTS_STRATEGY)
def test_words_match_whitespace_split_without_hash_collisions(texts):
    encoded = [text.encode() for text in texts]
    words = Words(encoded)
    expected = [text.split() for text in encoded]
    assert words.counts.tolist() == list(map(len, expected))
    all_words = [word for tokens in expected for word in tokens]
    hashes = words.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets([text.encode() for text in texts], width)
    hashed = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    exact = [shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, exact))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


def test_rebatch_merges_groups_that_span_batches():
    keys = [[1, 1], [1, 2, 3, 3], [], [3], [4]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, "key")
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [[1, 1, 1], [2], [3, 3, 3], [4]]


def test_deduplicate_keeps_one_row_per_id(spark):
    rows, expected = with_edge_case_ids([None, "a"])
    assert (
        dict(deduplicate_by_id(create_documents_df(spark, rows)).collect()) == expected
    )


def test_shared_hashes_are_counted_across_tasks_and_buckets(spark):
    rng = np.random.default_rng(1)
    pool = rng.integers(-(2**63), 2**63, 3000)
    hashes_by_id = {
        n: [7, *rng.choice(pool, 12, replace=False).tolist()][n % 3 :]
        for n in range(200)
    }
    df = spark.createDataFrame(
        list(hashes_by_id.items()), "id long, hashes array<long>"
    )

    def hasher(batches):
        return (
            (batch["id"].to_numpy(), *from_list_array(batch["hashes"]))
            for batch in batches
        )

    counts = Counter(value for hashes in hashes_by_id.values() for value in hashes)
    expected = {
        n: sum(counts[value] > 1 for value in hashes)
        for n, hashes in hashes_by_id.items()
    }
    actual = dict(
        count_shared_hashes(df, hasher, counts.total(), bucket_hashes=8).collect()
    )
    assert actual == {n: shared for n, shared in expected.items() if shared}


def test_connected_components_handles_long_path_star_and_cycles(spark):
    edges = [(n, n + 1) for n in range(300)] + [(9999, n) for n in range(1000, 1200)]
    edges += [(-4, -7), (-7, -4), (5000, 5000)]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == smallest_reachable(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
