import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    nulls_last,
    edge_case_rows,
    random_text,
)
from weirline.llm import golomb
from weirline.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from weirline.llm.fingerprint_exchange import flag_duplicate_candidates

WHITESPACE_VARIANTS = [
    "a b",
    "a\tb",
    "a \r\n b",
    "a  b",
    " a b",
    "a b\n",
    "a b ",
    "a\u00a0b",
    "A b",
    " ",
]
ROWS = (
    [(index, random_text(index % 250 if index % 3 else 0, 8)) for index in range(300)]
    + list(enumerate(WHITESPACE_VARIANTS, 500))
    + edge_case_rows()
)


def groups() -> dict[str, list]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(ROWS, key=lambda row: nulls_last(row[0])):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return ids_by_text


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 20), min_size=1))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_random_fingerprints_compress_close_to_entropy():
    fingerprints = np.sort(np.random.default_rng(0).integers(10_000 << 10, size=10_000))
    assert 8 * len(golomb.encode(fingerprints)) / len(fingerprints) < 11.7


def test_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(20_000, numPartitions=5).withColumn(
        "value",
        F.when(F.col("id") % 100 == 0, F.col("id") % 5000).otherwise(F.col("id")),
    )
    candidate_ids = {
        row.id
        for row in flag_duplicate_candidates(df, F.col("value"))
        .filter("suspect")
        .collect()
    }
    assert candidate_ids >= set(range(0, 20_000, 100)) and len(candidate_ids) < 200 + 60


@pytest.mark.parametrize("spare_bits", [10, -4], ids=["usual", "colliding"])
def test_duplicate_groups_match_reference(spark, spare_bits):
    expected = [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups().items()
        for rank, doc_id in enumerate(ids)
    ]
    assert Counter(
        map(
            tuple,
            find_exact_duplicate_groups(
                create_documents_df(spark, ROWS), spare_bits
            ).collect(),
        )
    ) == Counter(expected)


def test_keeps_one_unmodified_row_per_group(spark):
    result_df = drop_exact_duplicates(
        create_documents_df(spark, ROWS).repartition(4, "text")
    )
    assert_extra_columns_preserved(result_df)
    deduplicated_rows = result_df.select("doc_id", "text").collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        ids[0] for ids in groups().values()
    )
    assert set(map(tuple, deduplicated_rows)) < {row[:2] for row in ROWS}


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicate_groups(create_documents_df(spark, [])).collect() == []
