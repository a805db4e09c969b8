"""Classify URLs with explicit allow and block rules, falling back to a trained model when no rule matches."""

import csv
import json
import string
from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirline.functions.building import first_match
from weirline.llm.columns import AliasedTable, array_literal, let
from weirline.scaling.execution import checkpoint_scope, materialise

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_REGEX = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_STEPS_PER_CHECKPOINT = 4


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to a `/`, `?` or `#`, with A to Z lowercased. Empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_REGEX, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a `?` or `#`. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_REGEX, 2)


def hashed_ngrams(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of a URL's character n-grams, plus bucket 0 as the bias feature.

    Case, digits and separators are normalised, so a word produces the same n-grams anywhere in the URL.
    """
    words = F.regexp_replace(
        F.lower(F.concat_ws(" ", F.lit(""), host, path, F.lit(""))),
        r"[^\p{L}0-9]+",
        " ",
    )

    def extract_ngrams(text: Column) -> Column:
        return F.concat(
            *(
                F.regexp_extract_all(text, F.lit(f"(?=(.{{{length}}}))"), 1)
                for length in _NGRAM_LENGTHS
            )
        )

    ngrams = let(F.regexp_replace(words, "[0-9]+", "0"), extract_ngrams)
    return F.array_union(
        F.transform(ngrams, lambda ngram: 1 + F.pmod(F.hash(ngram), buckets - 1)),
        F.array(F.lit(0)),
    )


class UrlModel(NamedTuple):
    """Logistic regression with one weight per hash bucket. Each URL's feature vector is L2-normalised."""

    weights: list[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that the URL should be blocked."""
        weights = array_literal(self.weights, "double")

        def compute_margin(features: Column) -> Column:
            total = F.aggregate(
                features, F.lit(0.0), lambda acc, feature: acc + weights[feature]
            )
            return total / F.sqrt(F.size(features))

        return 1 / (
            1
            + F.exp(-let(hashed_ngrams(host, path, len(self.weights)), compute_margin))
        )


def load_starter_labels(spark: SparkSession) -> DataFrame:
    """Load the bundled synthetic examples as `url` and `blocked`, for use when no better labels are available."""
    reader = csv.DictReader(
        files("weirline.llm").joinpath("url_labels.csv").read_text("utf-8").splitlines()
    )
    rows = [{"url": row["url"], "blocked": row["verdict"] == BLOCK} for row in reader]
    label_array = F.from_json(
        F.lit(json.dumps(rows)), "array<struct<url string, blocked boolean>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(label_array))


def _gradient_step(df: DataFrame, step: int, penalty: float) -> DataFrame:
    """Apply one Nesterov gradient step to `df`, which has one row per example and feature, with that feature's weight.

    With L2-normalised examples, the loss curvature along a feature is at most a quarter of its example count. Dividing
    the gradient by this bound avoids tuning a learning rate and updates rare features as quickly as common ones.
    """
    margin = F.sum(F.col("ahead") * F.col("value")).over(Window.partitionBy("example"))
    df = df.withColumn(
        "slope", (1 / (1 + F.exp(-margin)) - F.col("label")) * F.col("value")
    )
    feature_window = Window.partitionBy("feature")
    gradient = F.sum("slope").over(feature_window) + penalty * F.col("ahead")
    df = df.withColumn(
        "moved",
        F.col("ahead") - gradient / (F.count("*").over(feature_window) / 4 + penalty),
    )
    lookahead = F.col("moved") + step / (step + 3) * (F.col("moved") - F.col("weight"))
    return df.select(
        "example",
        "label",
        "feature",
        "value",
        F.col("moved").alias("weight"),
        lookahead.alias("ahead"),
    )


def train_url_model(
    labelled: DataFrame,
    buckets: int = 1 << 16,
    steps: int = 24,
    penalty: float = 0.01,
    max_examples: int = 10_000,
) -> UrlModel:
    """Train the model on `url` and `blocked` rows, using at most the `max_examples` URLs with the smallest hashes.

    Rows with nulls are ignored, and duplicate URLs become one example with the mean label. With no examples, the model
    predicts 0.5 for every URL.
    """
    valid_labels = labelled.select(
        "url", F.col("blocked").cast("int").alias("label")
    ).dropna()
    mean_labels = valid_labels.groupBy("url").agg(F.avg("label").alias("label"))
    examples = mean_labels.orderBy(F.xxhash64("url"), "url").limit(max_examples)
    features = hashed_ngrams(
        extract_host(F.col("url")), extract_path(F.col("url")), buckets
    )
    examples = examples.select(
        F.xxhash64("url").alias("example"), "label", features.alias("features")
    )
    value = 1 / F.sqrt(F.size("features"))
    train_df = examples.select(
        "example",
        "label",
        value.alias("value"),
        F.explode_outer("features").alias("feature"),
    )
    train_df = train_df.withColumns({"weight": F.lit(0.0), "ahead": F.lit(0.0)})
    weights = [0] * buckets
    with checkpoint_scope(labelled.sparkSession):
        for step in range(steps):
            if step % _STEPS_PER_CHECKPOINT == 0:
                # The bounded sample fits in one partition, so the gradient steps need no shuffle.
                train_df = materialise(train_df).coalesce(1)
            train_df = _gradient_step(train_df, step, penalty)
        for feature, weight in (
            train_df.groupBy("feature").agg(F.round(F.first("weight"), 6)).collect()
        ):
            weights[feature] = weight
    return UrlModel(weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 2 / 3,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_probability` and `verdict` for each row's `url`, without a shuffle.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches, `rule` is null and the
    URL is blocked if its probability exceeds `threshold`. The default is above the 0.5 that URLs with only unseen
    n-grams tend to score. A URL that is null or has no `://` gets an empty host and path. Each row is classified
    independently, regardless of URL length.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    source = AliasedTable(pages)
    url = source["url"].cast("string")
    host = F.col("host")
    path = F.col("path")

    def matches_rule(rule: UrlRule) -> Column:
        return F.concat(F.lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    df = source.rows.withColumns({"host": extract_host(url), "path": extract_path(url)})
    df = df.withColumn("probability", model.block_probability(host, path))
    rule_cases = [(matches_rule(rule), rule.verdict) for rule in sorted_rules]
    return source.restore(
        df,
        host=host,
        path=path,
        rule=first_match(
            (matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
        ).cast("string"),
        verdict=first_match(
            [*rule_cases, (F.col("probability") > threshold, BLOCK)], ALLOW
        ),
        block_probability="probability",
    )
