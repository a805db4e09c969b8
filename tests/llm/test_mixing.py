import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    words_of,
)
from weirline.llm.hypergeometric import (
    sample_hypergeometric,
    permute_index,
    split_quotas,
)
from weirline.llm.mixing import mix_sources, cyclic_weights, with_targets

ROWS = [
    (
        index,
        random_text(index, 5 + index % 90),
        ["web", "web", "Zines", "éss", None][index % 5],
    )
    for index in range(300)
]


def reference_targets(
    sizes: dict, weights: dict, scale: float, max_repeats: float
) -> dict:
    targets = {}
    while uncapped_sources := [source for source in sizes if source not in targets]:
        rate = (scale * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped_sources)
        )
        capped_targets = {
            source: max_repeats * sizes[source]
            for source in uncapped_sources
            if rate * weights[source] > max_repeats * sizes[source]
        }
        targets |= capped_targets or {
            source: rate * weights[source] for source in uncapped_sources
        }
    return targets


def test_redistributes_excess_until_no_source_exceeds_repeat_limit(spark):
    sources = [
        ("a", 10, 3.0),
        ("b", 100, 1.0),
        ("c", 45, 2.0),
        ("d", 45, 0.0),
        ("e", 0, 1.0),
    ]
    sources_df = spark.createDataFrame(
        sources, "source string, source_size long, weight double"
    )
    targets_df = with_targets(sources_df, scale=1.0, max_repeats=2).select(
        "source", "target"
    )
    assert_rows_equal(
        targets_df, [("a", 20.0), ("b", 90.0), ("c", 90.0), ("d", 0.0), ("e", 0.0)]
    )


def test_samples_follow_hypergeometric_distribution(spark):
    good, bad, draws, trials = 7, 13, 8, 20_000
    sample_col = sample_hypergeometric(
        *(F.lit(count).cast("long") for count in (good, bad, draws)), F.col("id")
    )
    observed = dict(spark.range(trials).groupBy(sample_col).count().collect())
    for outcome in range(draws + 1):
        expected = (
            trials
            * math.comb(good, outcome)
            * math.comb(bad, draws - outcome)
            / math.comb(good + bad, draws)
        )
        assert abs(observed.get(outcome, 0) - expected) <= 4 * math.sqrt(expected)


def test_block_permutation_is_bijective(spark):
    permuted = [
        row[0]
        for row in spark.range(97)
        .select(permute_index(F.col("id"), F.lit(97), F.lit(1)))
        .collect()
    ]
    assert permuted != sorted(permuted) == list(range(97))


def test_split_quotas_preserves_totals_and_balances_shards(spark):
    quotas = {1: 70_000, 2: 1, 3: 0, 4: 30_000}
    splits = split_quotas(
        spark.createDataFrame(quotas.items(), "colour long, quota long"), shards=75
    ).collect()
    for source_id, quota in quotas.items():
        items = [
            item
            for row in splits
            if row.colour == source_id
            for item in range(row.first, row.first + row["count"])
        ]
        assert sorted(items) == list(range(quota))
    assert {
        sum(row["count"] for row in splits if row.shard == shard) for shard in range(75)
    } == {1333, 1334}
    squared_deviations = [
        (row["count"] - 400) ** 2 for row in splits if row.colour == 4
    ]
    assert sum(squared_deviations) / 75 == pytest.approx(1333 * 0.3 * 0.7, rel=0.5)


def test_split_quotas_matches_full_shuffle_distribution(spark):
    quotas = {1: 6000, 2: 4000, 3: 2000}
    num_shards = 4000
    shuffled = random.Random(0).sample(
        list(quotas), 3 * num_shards, counts=quotas.values()
    )
    expected = Counter(tuple(sorted(items)) for items in zip(*[iter(shuffled)] * 3))
    by_shard = defaultdict(list)
    for row in split_quotas(
        spark.createDataFrame(quotas.items(), "colour long, quota long"), num_shards
    ).collect():
        by_shard[row.shard] += [row.colour] * row["count"]
    actual = Counter(tuple(sorted(items)) for items in by_shard.values())
    assert all(
        abs(actual[items] - expected[items]) <= 4 * math.sqrt(2 * expected[items])
        for items in actual | expected
    )


def test_assigns_each_copy_to_shard_of_its_midpoint_block(spark):
    docs_df = create_documents_df(spark, ROWS)
    word_counts = {doc_id: len(words_of(text)) for doc_id, text, _ in ROWS}
    hashed_df = docs_df.selectExpr(
        "source",
        "xxhash64(source)",
        "xxhash64(0, false, doc_id, xxhash64(text))",
        "doc_id",
    )
    ids_by_source = defaultdict(list)
    blocks = []
    quotas = {}
    for _, source_id, _, doc_id in sorted(hashed_df.collect(), key=lambda row: row[2]):
        ids_by_source[source_id].append(doc_id)
    for source_id, doc_ids in ids_by_source.items():
        offset = 0
        for doc_id in doc_ids * 2:
            blocks.append(
                (doc_id, source_id, (offset + word_counts[doc_id] // 2) // 64)
            )
            offset += word_counts[doc_id]
        quotas[source_id] = math.ceil(offset / 64)

    num_shards = math.ceil(2 * sum(word_counts.values()) / 2000)
    splits = split_quotas(
        spark.createDataFrame(quotas.items(), "colour long, quota long"), num_shards
    ).collect()
    shard_by_block = {
        (row.colour, row.first + i): row.shard
        for row in splits
        for i in range(row["count"])
    }
    blocks_df = spark.createDataFrame(
        [(*row, quotas[row[1]]) for row in blocks],
        "id long, colour long, at long, of long",
    )
    permuted = blocks_df.select(
        "id",
        "colour",
        permute_index(F.col("at"), F.col("of"), F.xxhash64(F.lit(0), "colour")),
    ).collect()
    mix = mix_sources(
        docs_df, F.col("source_size"), scale=2, block_words=64, shard_words=2000
    )
    assert_rows_equal(
        mix.copies["doc_id", "shard"],
        [
            (doc_id, shard_by_block[source_id, block])
            for doc_id, source_id, block in permuted
        ],
    )


def test_trimmed_mix_with_edge_case_rows_meets_exact_word_targets(spark, either_route):
    rows = ROWS + edge_case_rows()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_targets(
        sizes, {"Zines": 3, "books": 1, "web": 2, "éss": 3, None: 1}, 1.5, 2
    )
    mix = mix_sources(
        create_documents_df(spark, rows),
        cyclic_weights([3, 1, 2]),
        1.5,
        trim=True,
        block_words=64,
        shard_words=20_000,
    )
    assert_extra_columns_preserved(mix.copies, "shard")
    doc_stats = {row.number: row for row in mix.accounts.collect()}
    copies = mix.copies.collect()

    assert Counter((row.doc_id, row.size) for row in doc_stats.values()) == Counter(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    assert {row.source: row.target for row in doc_stats.values()} == pytest.approx(
        targets
    )
    words_by_source = Counter()
    words_by_row = Counter()
    positions_by_shard = defaultdict(list)
    for copy in copies:
        assert (
            copy.words == len(words_of(copy.text)) > 0
            and copy.doc_id == doc_stats[copy.number].doc_id
        )
        words_by_source[copy.source] += copy.words
        words_by_row[copy.number] += copy.words
        positions_by_shard[copy.shard].append(copy.position)
    assert words_by_source == {
        source: math.floor(target + 0.5) for source, target in targets.items()
    }
    assert all(
        num_words <= 2 * doc_stats[row_number].size
        for row_number, num_words in words_by_row.items()
    )
    assert len(positions_by_shard) > 4 and all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_untrimmed_mix_is_independent_of_partitioning(spark):
    def collect_mix(rows, num_partitions):
        mix = mix_sources(
            create_documents_df(spark, rows, num_partitions),
            {"web": 1, None: 3},
            0.4,
            block_words=64,
            shard_words=2000,
        )
        return sorted(
            mix.copies.select(
                "shard", "position", "doc_id", "text", "source", "words"
            ).collect()
        )

    copies = collect_mix(ROWS, 1)
    assert copies == collect_mix(ROWS[::-1], 5)
    assert {copy[2:5] for copy in copies} < set(ROWS)
    target_words = 0.4 * sum(len(words_of(text)) for _, text, _ in ROWS)
    for source, fraction in {"web": 0.25, None: 0.75, "Zines": 0}.items():
        assert (
            abs(
                sum(copy.words for copy in copies if copy.source == source)
                - fraction * target_words
            )
            <= 48
        )


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(create_documents_df(spark, []), cyclic_weights([1]))
    assert mix.copies.collect() == mix.accounts.collect() == []
