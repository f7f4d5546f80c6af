import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from segmentkit.llm.queries import CRAWL_RULES
from segmentkit.llm.url_features import lexical_features, url_host, url_path
from segmentkit.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
    probability_sql,
)
from segmentkit.sources.tables import local_rows
from tests.llm.corpora import to_multiset, preserves_extra_columns, random_text, table

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def labelled_urls(seed, count):
    """Generate synthetic (url, blocked) rows. Blocked URLs have digits in the host, many query parameters, or an .invalid TLD."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        name, path, kind = (
            random_text(rng.random(), 1),
            random_text(rng.random(), 3).replace(" ", "/"),
            i % 6,
        )
        host = f"{rng.getrandbits(20)}" if kind == 0 else name
        query = "&".join(
            f"{key}={rng.randrange(99)}"
            for key in "abcdef"[: 6 if kind == 1 else rng.randrange(3)]
        )
        rows.append(
            (
                f"https://{host}.{'invalid' if kind == 2 else 'example'}/{path}?{query}",
                kind < 3,
            )
        )
    return rows


@pytest.fixture(scope="module")
def lenient(spark):
    return fit_url_model(table(spark, [], LABELLED_URL_SCHEMA))


def test_held_out_accuracy(spark):
    model = fit_url_model(
        table(
            spark,
            [*labelled_urls(0, 900), (None, True), ("x", None)],
            LABELLED_URL_SCHEMA,
        ),
        600,
        trees=6,
    )
    predictions = classify_urls(
        table(spark, labelled_urls(1, 300), LABELLED_URL_SCHEMA), model
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in predictions) >= 294


def test_probability_sql_matches_gbt_predictions(spark):
    df = spark.range(400).selectExpr("array(sin(id), id % 7 / 1e5, cos(id * id)) AS x")
    df = df.withColumns(
        {
            "features": array_to_vector("x"),
            "label": F.expr("double(x[0] * x[2] > x[1] * 4e3)"),
        }
    )
    model = GBTClassifier(maxIter=4, maxDepth=3, seed=1).fit(df)
    error = F.abs(
        vector_to_array("probability")[1] - F.expr(probability_sql(model).format("x"))
    )
    assert model.transform(df).agg(F.max(error)).first()[0] < 1e-12


def test_lexical_features_match_hand_computed_values(spark):
    features = lexical_features(url_host(), url_path())
    urls = local_rows(spark, "url string", [("x://a-1.b/c/d%20?e=1&f#g&h",)])
    assert urls.select(
        *(value.alias(name) for name, value in features.items())
    ).first().asDict() == pytest.approx(
        {
            "length": 26,
            "host_length": 5,
            "path_length": 7,
            "query_length": 5,
            "host_depth": 2,
            "path_depth": 2,
            "digit_ratio": 4 / 26,
            "host_digit_ratio": 0.2,
            "host_hyphens": 1,
            "entropy": 4.70043972 - 12 / 26,
            "host_entropy": 2.32192809,
            "parameters": 2,
            "escapes": 1,
        }
    )


def test_longest_matching_rule_takes_precedence(spark, lenient):
    long_path = "/de/" + "x" * 200_000
    expected = [
        (
            "https://WWW.Example.ORG/es/a?x=/",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        (
            "https://example.org/en/12#/es/",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("https://example.org?/es/", "example.org", "", None, ALLOW),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("a://com/de/b://org/", "com", "/de/b://org/", "com/de/", BLOCK),
        ("http://É.example.com/fr/\n", "É.example.com", "/fr/\n", "com/fr/", ALLOW),
        ("http://example.com" + long_path, "example.com", long_path, "com/de/", BLOCK),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    rows = classify_urls(
        table(spark, [row[:1] for row in expected], "url string"), lenient, CRAWL_RULES
    ).collect()
    assert to_multiset(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ) == to_multiset(expected)
    assert preserves_extra_columns(rows)


def test_block_rule_takes_precedence_on_tie(spark, lenient):
    urls = table(spark, [("http://a.example/",)], "url string")
    assert (
        classify_urls(
            urls, lenient, [UrlRule(ALLOW, "example"), UrlRule(BLOCK, "example")]
        )
        .first()
        .verdict
        == BLOCK
    )


def test_weak_labels_require_whole_word_match_in_host(spark):
    urls = [
        ("http://big-casino7.example/",),
        ("http://alphabet.example/casino",),
        (None,),
    ]
    labels = dict(label_by_host_words(table(spark, urls, "url string")).collect())
    assert [labels[url] for (url,) in urls] == [True, False, False]


def test_empty_table(spark, lenient):
    assert classify_urls(table(spark, [], "url string"), lenient).collect() == []
