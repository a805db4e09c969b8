import hashlib
import zlib
from importlib.resources import files

import pytest

from tests.comparing import assert_matches_sql, create_duckdb_views
from tests.llm.test_personal_data import reference_spans
from weirline.llm import queries


def test_exact_duplicates_match_reference_sql(spark, medium_dir):
    statement = files("weirline.llm").joinpath("sql/exact_duplicates.sql").read_text()
    assert_matches_sql(
        queries.exact_duplicates(spark, medium_dir),
        create_duckdb_views(medium_dir),
        statement,
    )


def test_quality_scores_meet_min_held_out_accuracy(spark, medium_dir):
    labels = dict(
        create_duckdb_views(medium_dir)
        .sql("SELECT doc_id, quality FROM labels")
        .fetchall()
    )
    scored = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) / len(is_correct) >= 0.93


def test_toxicity_scores_meet_min_held_out_recall_per_class(spark, medium_dir):
    labels = dict(
        create_duckdb_views(medium_dir)
        .sql("SELECT doc_id, toxic FROM labels")
        .fetchall()
    )
    scored = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    for label, min_recall in ((0, 0.95), (1, 0.7)):
        is_correct = [
            row.predicted == label
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall


def test_personal_data_digest_and_counts_match_reference_spans(spark, small_dir):
    texts = dict(
        create_duckdb_views(small_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )
    for row in queries.personal_data_spans(spark, small_dir).collect():
        spans = reference_spans(texts.pop(row.doc_id))
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join(":".join(map(str, span)) for span in spans).encode()
            ).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
    assert not texts


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.byte_shards, queries.repetition_rules]
)
def test_returns_one_row_per_document(spark, small_dir, query):
    expected = (
        create_duckdb_views(small_dir).sql("SELECT doc_id FROM documents").fetchall()
    )
    assert sorted(row[:1] for row in query(spark, small_dir).collect()) == sorted(
        expected
    )
