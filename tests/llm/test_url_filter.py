"""Tests for the URL filter. All URLs are synthetic."""

import random
from itertools import groupby, takewhile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from weirline.llm.queries import URL_RULES
from weirline.llm.url_filter import (
    hashed_ngrams,
    extract_host,
    classify_urls,
    extract_path,
    load_starter_labels,
    train_url_model,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(load_starter_labels(spark))


def create_pages_df(spark, urls):
    df = spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )
    return df.withColumns({"Host": F.lit(1), "probability": F.lit("own")})


def test_applies_longest_matching_rule_and_handles_malformed_urls(spark, model):
    expected = [
        ("https://casino.com/", "casino.com", "/", "com/", "allow"),
        (
            "http://Blog.EXAMPLE.com/en/A?x=/fr/#y",
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/1",
            "m.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
        ("x://net/fr/://b", "net", "/fr/://b", "net/fr/", "block"),
        ("http://library.net/FR/", "library.net", "/FR/", None, "allow"),
        ("http://École.example.com?q=/", "École.example.com", "", None, "allow"),
        (
            "http://a.com/" + "long/" * 40_000,
            "a.com",
            "/" + "long/" * 40_000,
            "com/",
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")],
    ]
    result_df = classify_urls(
        create_pages_df(spark, [row[0] for row in expected]), model, URL_RULES
    )
    assert result_df.columns == [
        "page_id",
        "url",
        "host",
        "probability",
        "path",
        "rule",
        "verdict",
        "block_probability",
    ]
    assert_rows_equal(
        result_df.filter("probability = 'own'").select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def random_urls() -> list[str]:
    rng = random.Random(0)
    prefixes = ["http://", "http://", "http://WWW.", "a:/", "://b."]
    parts = [
        "example.com",
        "example.com",
        "www.",
        ".net",
        "/en/",
        "/es/",
        "/fr/",
        "/",
        "?",
        "#",
        "É",
        "-42",
        "7",
    ]
    return [
        rng.choice(prefixes) + "".join(rng.choices(parts, k=rng.randint(0, 4)))
        for _ in range(1500)
    ]


def reference_split_url(url: str) -> tuple[str, str]:
    host, slash, path = "".join(
        takewhile(lambda char: char not in "?#", url.partition("://")[2])
    ).partition("/")
    return host.encode().lower().decode(), slash + path


def test_rule_lookup_matches_brute_force_over_parent_domains(spark, model):
    expected = []
    for url in random_urls():
        host, path = reference_split_url(url)
        domains = [
            host.split(".", n_splits)[-1] for n_splits in range(host.count(".") + 1)
        ]
        matching_rules = [
            rule.host + rule.path
            for rule in URL_RULES
            if rule.host in domains and path.startswith(rule.path)
        ]
        expected.append((url, host, path, max(matching_rules, key=len, default=None)))
    assert len({row[3] for row in expected}) == len(URL_RULES) + 1
    assert_rows_equal(
        classify_urls(create_pages_df(spark, random_urls()), model, URL_RULES)[
            "url", "host", "path", "rule"
        ],
        expected,
    )


def test_hashed_ngram_features_match_reference(spark):
    def extract_ngrams(url: str) -> list[str]:
        text = " {} {} ".format(*reference_split_url(url)).lower()
        runs = groupby(
            text,
            lambda char: None if char.isalpha() else "0" if char.isdigit() else " ",
        )
        text = "".join(placeholder or "".join(run) for placeholder, run in runs)
        return [
            text[start : start + size]
            for size in (3, 4, 5)
            for start in range(len(text) - size + 1)
        ]

    df = spark.createDataFrame(
        [(url, extract_ngrams(url)) for url in random_urls()],
        "url string, grams array<string>",
    )
    features = hashed_ngrams(
        extract_host(F.col("url")), extract_path(F.col("url")), 1000
    )
    for actual, hashes in df.select(
        features, F.transform("grams", lambda ngram: F.hash(ngram))
    ).collect():
        assert sorted(actual) == sorted(
            {0, *(1 + ngram_hash % 999 for ngram_hash in hashes)}
        )


def test_model_classifies_unseen_urls(spark, model):
    blocked_names = [
        "vegas-casino",
        "pokerbets",
        "adult-clips",
        "pills-cheap",
        "popup-tracker",
        "xxx-cams",
        "lottery-jackpot",
    ]
    allowed_names = [
        "river-museum",
        "kitchen-recipes",
        "town-library",
        "biology-journal",
        "railway-history",
        "knitting",
        "zoo",
    ]
    urls = {
        f"http://www.{name}.example.org/en/5": name in blocked_names
        for name in blocked_names + allowed_names
    }
    result_df = classify_urls(create_pages_df(spark, urls), model)
    assert {row.url: row.verdict == "block" for row in result_df.collect()} == urls


def test_training_converges_to_newtons_method_optimum(spark):
    labelled_df = load_starter_labels(spark).union(
        spark.createDataFrame(
            [(None, True), ("http://a.org/", None)], LABELLED_URL_SCHEMA
        )
    )
    ngrams = hashed_ngrams(extract_host(F.col("url")), extract_path(F.col("url")), 256)
    examples = labelled_df.dropna().select(ngrams, "blocked").collect()
    features = np.zeros((len(examples), 256))
    labels = np.array([row.blocked for row in examples])
    for row, (buckets, _) in zip(features, examples):
        row[buckets] = len(buckets) ** -0.5
    weights = np.zeros(256)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(256)
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + weights
        )
    assert train_url_model(
        labelled_df.union(labelled_df), buckets=256, penalty=1.0
    ).weights == pytest.approx(weights, abs=0.03)


def test_blocks_nothing_without_training_data(spark):
    untrained_model = train_url_model(
        spark.createDataFrame([], LABELLED_URL_SCHEMA), steps=1
    )
    assert_rows_equal(
        classify_urls(
            create_pages_df(spark, ["http://casino.org/"]), untrained_model
        ).select("block_probability", "verdict"),
        [(0.5, "allow")],
    )
    assert (
        classify_urls(create_pages_df(spark, []), untrained_model, URL_RULES).collect()
        == []
    )
