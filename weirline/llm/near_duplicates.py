"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

A bucket can contain a large fraction of the corpus, so its pairs are never enumerated. Identical texts are deduplicated
first. Each text is then verified against the leader of each of its buckets, which connects most of a cluster in linear
time. `bucket_search` looks for the missing edges only in buckets that still span several clusters.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.arrays import rebatch_by_size
from weirline.llm.bucket_search import estimate_load, find_cross_component_edges
from weirline.llm.columns import AliasedTable, deduplicate_by_key
from weirline.llm.probminhash import (
    REGISTER_DTYPE,
    SimilarityConfig,
    build_shingle_bags,
    compute_signature,
)
from weirline.scaling.components import with_connected_component
from weirline.scaling.execution import checkpoint_scope, materialise, staged
from weirline.scaling.joins import find_hot_keys, bloom_prefilter, salted_join


def _minhash_signature(text: Column, config: SimilarityConfig) -> Column:
    @F.arrow_udf("binary")
    def signature_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        batches = rebatch_by_size([pa.record_batch({"text": encoded.dictionary})])
        bags = (
            bag
            for batch in batches
            for bag in build_shingle_bags(batch["text"], config.shingle_words)
        )
        signatures = pa.array(
            [compute_signature(bag, config.registers).tobytes() for bag in bags],
            pa.binary(),
        )
        return signatures.take(encoded.indices)

    return signature_udf(text)


def _find_shared_lsh_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `node`, `load`, `band`, `bucket` and the bucket's `leader` for members of buckets with multiple texts."""
    band_bytes = config.band_registers * REGISTER_DTYPE.itemsize
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    )
    members = banded.select("node", "load", "band", bucket.alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("texts")
    )
    shared_buckets = materialise(buckets.filter(F.col("texts") > 1).drop("texts"))
    prefiltered = materialise(
        bloom_prefilter(members, F.col("bucket"), shared_buckets.select("bucket"))
    )
    return materialise(salted_join(prefiltered, shared_buckets, ["bucket"], "inner"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the node pairs (`a`, `b`) whose exact similarity meets the threshold."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(rebatch_by_size(batches, "text_a"), "text_b"):
            bags = (
                build_shingle_bags(batch[column], config.shingle_words)
                for column in ("text_a", "text_b")
            )
            yield batch.select(["a", "b"]).filter(
                pa.array(map(config.links, *bags), pa.bool_())
            )

    pairs = joined = materialise(pairs)
    for join_key in "ba":
        joined = salted_join(
            joined,
            texts.toDF(join_key, f"text_{join_key}"),
            [join_key],
            "inner",
            find_hot_keys(pairs, [join_key]),
        )
    return joined.mapInArrow(verify_batches, "a long, b long")


def _find_similarity_components(
    nodes: DataFrame, members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that shares a bucket."""
    non_leaders = members.filter(F.col("node") != F.col("leader"))
    edges = _verify_candidate_pairs(
        non_leaders.select("leader", "node").toDF("a", "b").distinct(), texts, config
    )
    components = materialise(
        with_connected_component(texts.select("node"), "node", edges)
    )
    labelled = non_leaders.drop("leader").join(components, "node")
    cross_edges = find_cross_component_edges(
        labelled, nodes.select("node", "signature"), texts, config
    )
    return with_connected_component(
        components.withColumnRenamed("component", "part"), "part", cross_edges
    ).drop("part")


def _assign_clusters(table: AliasedTable, config: SimilarityConfig) -> DataFrame:
    """Return each input `row` with its cluster's representative row (`first`) and size (`class_size`)."""
    digest = F.unhex(F.sha2(table.text, 256)).alias("digest")
    row_key = F.struct(
        table.key.alias("doc"), F.monotonically_increasing_id().alias("number")
    )
    with_signatures = table.rows.withColumn(
        "signature", _minhash_signature(table.text, config)
    )
    rows = materialise(
        with_signatures.select(
            row_key.alias("row"),
            digest,
            "signature",
            estimate_load(table.text).alias("load"),
        )
    )
    text_aggs = (F.first(name).alias(name) for name in ("signature", "load"))
    node_aggs = F.min("row").alias("first"), F.count("*").alias("copies"), *text_aggs
    nodes = materialise(
        rows.groupBy("digest")
        .agg(*node_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _find_shared_lsh_buckets(nodes, config)

    candidates = materialise(
        nodes.join(members.select("node").distinct(), "node").select("node", "digest")
    )
    digest_hash = F.xxhash64("digest")
    prefiltered = bloom_prefilter(
        table.rows.select(digest, table.text.alias("text")),
        digest_hash,
        candidates.select(digest_hash),
    )
    with staged(
        prefiltered.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select("node", "text")
    ) as texts:
        components = _find_similarity_components(nodes, members, texts, config)
        labelled = nodes.drop("signature", "load").join(components, "node", "left")
        labelled = materialise(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
    clusters = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    text_clusters = salted_join(
        labelled.select("digest", "component"), clusters, ["component"], "inner"
    )
    return salted_join(rows.select("row", "digest"), text_clusters, ["digest"], "inner")


def find_near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in the cluster), `class_size` and `kept` for each row.

    Two texts share an edge if the probability Jaccard similarity of their frequency-weighted word shingles meets the
    threshold. A cluster is a connected component of that graph. Words are split on ASCII whitespace and compared
    exactly. A text shorter than one shingle only matches texts with the same words, so null and blank texts form a
    single cluster.

    Exactly one row per cluster is marked `kept`, even among duplicate rows: one with the smallest id, nulls last.
    All shingles are used, however long the text. Other columns are ignored.
    """

    def extract_doc_id(column: str) -> Column:
        return F.when(~F.col(f"{column}.doc.unnumbered"), F.col(f"{column}.doc.id"))

    is_representative = F.col("row") == F.col("first")
    columns = (
        extract_doc_id("row").alias("doc_id"),
        extract_doc_id("first").alias("class_id"),
        "class_size",
        is_representative.alias("kept"),
    )
    with checkpoint_scope(docs.sparkSession) as retain:
        return retain(_assign_clusters(AliasedTable(docs), config).select(*columns))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_clusters` marks as `kept`, unchanged. Ties are broken by row hash."""
    table = AliasedTable(docs)
    with checkpoint_scope(docs.sparkSession) as retain:
        representatives = retain(
            _assign_clusters(table, config)
            .filter(F.col("row") == F.col("first"))
            .select("row.doc")
        )
    deduplicated = deduplicate_by_key(
        table.rows.withColumn("doc", table.key), "doc", table.tiebreak
    )
    return table.restore(deduplicated.join(representatives, "doc"))
