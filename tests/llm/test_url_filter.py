import random

import pytest

from skyledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlFeatures,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import word

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "example.com", "/en/"),
]


def make_labelled_urls(seed: int, count: int) -> list[tuple]:
    """Generate synthetic URLs, a quarter labelled as blocked for a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        host = word(rng)
        path = f"{word(rng)}/{rng.randrange(999)}"
        if i % 8 == 0:
            host += rng.choice(["-casino", "-pills"])
        if i % 8 == 1:
            path = f"free-spins/{path}"
        rows.append((f"https://{host}.example.org/{path}", i % 8 < 2))
    return rows


def make_pages_df(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return df.selectExpr("*", "1 AS host", "2 AS rule", "3 AS ruling")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_urls(0, 400),
        (None, False),
        ("https://a.example.org/", None),
    ]
    return train_url_model(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA), UrlFeatures(buckets=4096)
    )


def test_classifier_is_accurate_on_held_out_urls(spark, model):
    urls, labels = zip(*make_labelled_urls(1, 400))
    actual = sorted(classify_urls(make_pages_df(spark, urls), RULES, model).collect())
    assert (
        sum(
            (row.verdict == BLOCK) == is_blocked
            for row, is_blocked in zip(actual, labels)
        )
        >= 0.95 * 400
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    long_path = "/" + "é" * 50_000
    expected = {
        "HTTP://Blog.EXAMPLE.com/en/A?b=/c#d": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "https://notexample.com/en/x": ("notexample.com", "/en/x", "com/"),
        "https://x-casino.example.com/EN/": ("x-casino.example.com", "/EN/", "com/"),
        "https://example.com?to=http://a.com/": ("example.com", "", None),
        "://É.com:80/a\nb": ("É.com:80", "/a\nb", None),
        f"ftp://{long_path}": ("", long_path, None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    actual = sorted(
        classify_urls(make_pages_df(spark, expected), RULES, model).collect()
    )
    assert [(row.host, row.path, row.rule) for row in actual] == list(expected.values())
    assert [row.verdict for row in actual[:4]] == [BLOCK, ALLOW, ALLOW, ALLOW]
    assert {row.verdict for row in actual} <= {ALLOW, BLOCK}


def test_classification_plan_has_no_python_udf_or_shuffle(spark, model, capsys):
    duplicates_df = spark.range(3).selectExpr(
        "bigint(NULL) AS page_id", "concat('a://b', id DIV 9) url"
    )
    result_df = classify_urls(duplicates_df, RULES, model)
    assert result_df.count() == 3
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_handles_empty_tables(spark):
    untrained_model = train_url_model(spark.createDataFrame([], LABELLED_URL_SCHEMA))
    (row,) = classify_urls(
        make_pages_df(spark, ["http://a/"]), [], untrained_model
    ).collect()
    assert (row.rule, row.verdict, row.block_probability) == (None, ALLOW, 0.5)
    assert (
        classify_urls(make_pages_df(spark, []), RULES, untrained_model).collect() == []
    )
