import zlib
from collections import Counter
from itertools import groupby

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    nulls_last,
    edge_case_rows,
    random_text,
)
from tests.plans import collect_shuffle_stats
from weirline.llm.sharding import assign_shards, build_shard_catalogue


def assert_valid_shards(result_df, input_rows, num_shards):
    assignments = sorted(
        result_df.select("doc_id", "text", "size", "shard", "slot").collect(),
        key=lambda row: row[3:],
    )
    assert Counter(row[:2] for row in assignments) == Counter(
        row[:2] for row in input_rows
    )
    assert [row.doc_id for row in assignments] == sorted(
        (row[0] for row in input_rows), key=nulls_last
    )
    total_bytes = sum(row.size for row in assignments)
    byte_offset = 0
    for row in assignments:
        assert row.size == len((row.text or "").encode()) + 1
        assert row.shard == (2 * byte_offset + row.size) * num_shards // (
            2 * total_bytes
        )
        byte_offset += row.size
    for _, shard_rows in groupby(assignments, key=lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))


def test_assigns_shard_by_document_byte_midpoint(spark):
    rows = [(1, "aaa"), (2, "é"), (3, None), (4, "bbbbbbb"), (5, "cc"), (6, "dddd")]
    result_df = assign_shards(create_documents_df(spark, rows), shards=3).select(
        "doc_id", "size", "shard", "slot"
    )
    assert_rows_equal(
        result_df,
        [
            (1, 4, 0, 0),
            (2, 3, 0, 1),
            (3, 1, 0, 2),
            (4, 8, 1, 0),
            (5, 3, 2, 0),
            (6, 5, 2, 1),
        ],
    )


def test_edge_case_rows_match_sequential_sharding(spark):
    rows = [
        (index, random_text(index, index * 7 % 900)) for index in range(400)
    ] + edge_case_rows()
    result_df = assign_shards(create_documents_df(spark, rows), shards=16)
    assert_extra_columns_preserved(result_df, "size", "shard")
    assert_valid_shards(result_df, rows, 16)


def test_catalogue_matches_assignments_without_shuffling_documents(spark):
    docs_df = create_documents_df(
        spark,
        [(index, random_text(index, index)) for index in range(100)] + edge_case_rows(),
    )
    assignments = assign_shards(docs_df, 5).collect()
    catalogue_df = build_shard_catalogue(docs_df, 5)
    assert_rows_equal(
        catalogue_df,
        [
            (r.doc_id, r.size, zlib.crc32((r.text or "").encode()), r.shard, r.slot)
            for r in assignments
        ],
    )
    assert not [
        name
        for columns, _ in collect_shuffle_stats(catalogue_df)
        for name in columns
        if name.startswith("_in")
    ]


def test_skewed_duplicate_rows_are_spread_across_shards(spark, as_if_large):
    rows = [(7, "same")] * 200 + [(index, "other") for index in range(30)]
    assert_valid_shards(
        assign_shards(create_documents_df(spark, rows), shards=5), rows, 5
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(create_documents_df(spark, [])).select("shard", "slot").collect()
        == []
    )
