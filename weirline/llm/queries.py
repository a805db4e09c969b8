"""Queries that run each corpus operator with standard settings on Parquet tables and return per-row summaries."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.llm.exact_duplicates import find_exact_duplicate_groups
from weirline.llm.line_runs import remove_repeated_lines
from weirline.llm.mixing import MixResult, mix_sources, cyclic_weights
from weirline.llm.near_duplicates import find_near_duplicate_clusters
from weirline.llm.packing import pack_documents
from weirline.llm.personal_data import DISCOVERED_KIND, find_personal_data
from weirline.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from weirline.llm.repetition import apply_repetition_rules
from weirline.llm.sharding import build_shard_catalogue
from weirline.llm.toxicity import score_toxicity, train_toxicity_model
from weirline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    load_starter_labels,
    train_url_model,
)

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer, located via the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def standard_mix(docs: DataFrame, trim: bool) -> MixResult:
    """Resample the corpus to 1.5x its size, with cyclic source weights 3, 1, 2 and at most two copies per document."""
    return mix_sources(
        docs, cyclic_weights([3, 1, 2]), scale=1.5, max_repeats=2, trim=trim
    )


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def standard_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, holding out a fifth of the labels for evaluation."""
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token IDs of each packed piece with their checksum."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def retrieval_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return with_piece_checksums(
        pack_documents(read_table(spark, sf_dir, "documents"), standard_tokenizer())
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and output shards in the standard mix."""
    mix = standard_mix(read_table(spark, sf_dir, "documents"), trim=True)
    shards = F.array_join(
        F.sort_array(F.collect_list("shard")).cast("array<string>"), ","
    )
    sampled_df = mix.copies.groupBy("number").agg(
        F.sum("words").alias("taken"), shards.alias("shards")
    )
    summary_df = mix.accounts.join(sampled_df, "number", "left").fillna(
        {"taken": 0, "shards": ""}
    )
    return summary_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the validated spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in 16 contiguous shards of nearly equal byte size."""
    return build_shard_catalogue(
        read_table(spark, sf_dir, "documents"), shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    scored_df = score_quality(
        docs, standard_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_clusters(read_table(spark, sf_dir, "documents"))


def repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics, and whether it passes the rules."""
    metrics_df = apply_repetition_rules(read_table(spark, sf_dir, "documents"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return metrics_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate line runs, keeping first occurrences, and return each text with its removed run and line counts."""
    removed_line_count = F.aggregate(
        "removed_runs", F.lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    return remove_repeated_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "text",
        F.size("removed_runs").cast("long").alias("n_removed_runs"),
        removed_line_count.cast("long").alias("n_removed_lines"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by the standard rules, falling back to a model trained on the starter labels."""
    classified_df = classify_urls(
        read_table(spark, sf_dir, "pages"),
        train_url_model(load_starter_labels(spark)),
        URL_RULES,
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document in the group is retained."""
    return find_exact_duplicate_groups(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, per-language flag, and whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    scored_df = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, sf_dir, "labels").filter(~held_out)
        ),
    )
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "language_threshold",
        "flagged",
    )
