"""Finding benchmark passages in documents by a prefix-filtered set join, in SQL functions alone.

Each window of a benchmark item is a set of shingles with their offsets. A stretch of a document
that contains a given share of them must contain one of the window's rarest few, its prefix. So
only prefixes are joined with the corpus, and a phrase that is common in documents yields no
candidates. Texts are scanned once and never shuffled, and shingles are compared as text.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    coalesce,
    collect_set,
    expr,
    lit,
    regexp_extract_all,
    row_number,
    translate,
)

from skyledger.functions.expressions import with_columns, named_columns
from skyledger.llm.documents import deduplicate_by_id
from skyledger.operators.joins import broadcast_if_small
from skyledger.sources.scratch import materialize, materialized

# Words are runs of digits, lower-case letters and anything beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# What a narrow row weighs, to state the size of the shingles as a number of such rows.
_ROW_BYTES = 32


@materialized
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 4,
    min_containment: float = 1.0,
    min_hit_percent: int = 5,
) -> DataFrame:
    """One row per document, saying which ``benchmark`` items (``item_id``, ``text``) it quotes.

    A window is ``window_words`` consecutive words of an item, or all of a shorter item. It occurs
    in an equally long stretch of a document that has ``min_containment`` of its shingles in place;
    by default, word for word. A to Z are lower-cased. ``n_hit`` counts the words inside any
    occurrence, and ``item_ids`` lists the items that occur, sorted and without null. A document is
    ``contaminated`` if it has hits and they are ``min_hit_percent`` or more of its ``n_words``.

    A null or empty text has no words, in either table. Repeated items count once. Documents are
    reduced by ``one_per_id``.
    """
    items = materialize(_build_benchmark_windows(benchmark, window_words))
    shingles = materialize(
        _build_window_shingles(items, shingle_words, min_containment)
    )
    scanned = materialize(_find_shingle_hits(deduplicate_by_id(docs), shingles))
    hits = scanned.filter("shingle IS NOT NULL")
    occurrences = materialize(
        _verify_candidates(_generate_candidates(hits, shingles), hits, shingles)
    )

    hit_words = occurrences.selectExpr(
        "doc_id", "explode(sequence(start, start + length - 1)) at"
    )
    counts = hit_words.groupBy("doc_id").agg(*named_columns(n_hit="count(DISTINCT at)"))
    quoted = (
        occurrences.join(items.select("window", "item_id"), "window")
        .groupBy("doc_id")
        .agg(*named_columns(item_ids="sort_array(collect_set(item_id))"))
    )
    lengths = scanned.filter("is_first").select("doc_id", "n_words")
    return with_columns(
        lengths.join(counts, "doc_id", "left").join(quoted, "doc_id", "left"),
        n_hit="coalesce(n_hit, 0)",
        item_ids="coalesce(item_ids, array())",
        contaminated=f"coalesce(100 * n_hit >= {min_hit_percent} * n_words, false)",
    )


def _words(text: str) -> Column:
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(coalesce(lowered, lit("")), lit(_WORD_PATTERN), 0).alias(
        "words"
    )


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """The distinct pairs of item and window, a window being its words joined by spaces."""
    windows = f"""transform(
        sequence(1, greatest(1, size(words) - {width - 1})),
        start -> array_join(slice(words, start, {width}), ' '))"""
    items = benchmark.select("item_id", _words("text")).filter("size(words) > 0")
    return items.selectExpr("item_id", f"explode({windows}) AS window").distinct()


def _build_window_shingles(
    items: DataFrame, width: int, min_containment: float
) -> DataFrame:
    """One row per window and offset, with how many of the window's shingles are ``needed``."""
    windows = with_columns(
        items.select("window").distinct(), words="split(window, ' ')"
    )
    windows = with_columns(
        windows, length="size(words)", width=f"least(size(words), {width})"
    )
    windows = with_columns(windows, total="length - width + 1")
    return windows.selectExpr("*", "explode(sequence(0, total - 1)) AS offset").select(
        *("window", "length", "width", "total", "offset"),
        *named_columns(
            needed=f"greatest(1, int(ceil({min_containment} * total)))",
            shingle="array_join(slice(words, offset + 1, width), ' ')",
        ),
    )


def _find_shingle_hits(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The places where documents have a benchmark shingle, and one ``is_first`` row for each."""
    known = shingles.select("shingle", "width").distinct()
    size = f"coalesce(sum(1 + octet_length(shingle) DIV {_ROW_BYTES}), 0)"
    rows, widths = known.agg(expr(size), collect_set("width")).collect()[0]
    widths = sorted(widths) or [1]

    shifted = [
        expr(f"slice(words, {n + 1}, size(words)) AS w{n}") for n in range(widths[-1])
    ]
    places = docs.select("doc_id", _words("text")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        arrays_zip(*shifted).alias("runs"),
    )
    places = places.selectExpr(
        "doc_id", "n_words", "posexplode_outer(runs) AS (place, run)"
    )
    # A run that passes the end of its text has null words, and so does not make a shingle.
    texts = (
        "concat(" + ", ' ', ".join(f"run.w{n}" for n in range(w)) + ")" for w in widths
    )
    cases = ", ".join(f"{number}, {text}" for number, text in enumerate(texts))
    places = places.selectExpr("*", f"stack({len(widths)}, {cases}) AS (kind, words)")
    found = places.join(
        broadcast_if_small(known.select("shingle"), rows),
        expr("words = shingle"),
        "left",
    )
    return (
        with_columns(found, is_first="coalesce(place, 0) = 0 AND kind = 0")
        .filter("is_first OR shingle IS NOT NULL")
        .select("doc_id", "n_words", "place", "shingle", "is_first")
    )


def _generate_candidates(hits: DataFrame, shingles: DataFrame) -> DataFrame:
    """The starts at which a document has a prefix shingle of a window, and room for all of it."""
    counted = shingles.join(hits.groupBy("shingle").count(), "shingle", "left")
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    prefixes = (
        counted.withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= total - needed + 1 AND count IS NOT NULL")
        .select("shingle", "window", "length", "offset")
    )
    return (
        with_columns(hits.join(prefixes, "shingle"), start="place - offset")
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .select("doc_id", "window", "start")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, hits: DataFrame, shingles: DataFrame
) -> DataFrame:
    """The candidates whose stretch has enough of the window's shingles, each in its place."""
    expected = with_columns(candidates.join(shingles, "window"), place="start + offset")
    return (
        expected.join(hits, ["doc_id", "place", "shingle"], "left_semi")
        .groupBy("doc_id", "window", "start", "length", "needed")
        .count()
        .filter("count >= needed")
        .select("doc_id", "window", "start", "length")
    )
