"""Small synthetic corpora and reference implementations for the tests."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": ["th", "er", "an", "ing", "wh", "ly", "sh", "ed", "of"],
    "fr": ["eau", "oi", "é", "que", "ç", "ier", "aux", "è", "ment"],
    "de": ["sch", "ung", "ü", "keit", "pf", "ß", "ein", "tz", "lich"],
}


def word(rng: random.Random, lang: str = "en") -> str:
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    return " ".join(word(rng, lang) for _ in range(num_words))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünï ÇÖDÉ 漢字\u00a0😀 \x00 \u2028 end\x1f",
    "ünï çödé 漢字\u00a0😀 \x00 \u2028 end\x1f",
    "12345 !!! ...",
    "x" * 30_000,
    "la " * 3_000,
    generate_text("long", 40_000),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable, partitions: int = 3
) -> DataFrame:
    """Build documents from texts or (id, text) pairs, adding columns that shadow internal names."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    conflicting_columns = (
        "id key start count words n_words parts group kept score".split()
    )
    docs_df = spark.createDataFrame(pairs, "doc_id long, text string").coalesce(
        partitions
    )
    return docs_df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in conflicting_columns)
    )


def with_edge_case_ids(texts: list) -> tuple[list[tuple], dict[int, str | None]]:
    """Return input rows that include null and duplicate IDs, and the expected text for each ID."""
    texts_by_id = dict(enumerate(texts)) | {
        -5: "twice the same",
        2**62: "the greater text",
    }
    return [
        *texts_by_id.items(),
        (None, "no id"),
        (-5, "twice the same"),
        (2**62, "lesser"),
    ], texts_by_id


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def shingles(text: str | None, ngram_size: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - ngram_size + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + ngram_size]) for start in starts)


def find_similar_pairs(sets_by_id: dict, min_jaccard_percent: int = 80) -> list[tuple]:
    return [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in combinations(sets_by_id.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= min_jaccard_percent * (len(set_a) + len(set_b) - overlap)
    ]


def find_duplicate_spans(texts_by_id: dict, ngram_size: int) -> list[tuple]:
    """Return merged (id, start, end) byte spans of word n-grams that also occur in a lower ID."""
    first_doc_by_ngram, spans = {}, []
    for doc_id in sorted(texts_by_id):
        words = list(re.finditer(rb"\S+", (texts_by_id[doc_id] or "").encode().lower()))
        for index in range(len(words) - ngram_size + 1):
            ngram = words[index : index + ngram_size]
            if (
                first_doc_by_ngram.setdefault(
                    b" ".join(word[0] for word in ngram), doc_id
                )
                < doc_id
            ):
                overlaps = (
                    spans
                    and spans[-1][0] == doc_id
                    and spans[-1][2] >= ngram[0].start()
                )
                start = spans.pop()[1] if overlaps else ngram[0].start()
                spans.append((doc_id, start, ngram[-1].end()))
    return spans


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
