from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    words_of,
)
from weirline.llm.repetition import apply_repetition_rules, measure_repetition


def repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "b\n", "é# ", "\t", "a"]), max_size=40
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_suffix_array_matches_sliding_window_reference(texts):
    for text, metrics in zip(
        texts,
        measure_repetition(pa.array(texts), min_repeat=4).to_pylist(),
        strict=True,
    ):
        words = words_of(text)
        assert (metrics["n_words"], metrics["word_chars"], metrics["n_symbols"]) == (
            len(words),
            len("".join(words)),
            text.count("#"),
        )
        assert metrics["n_repeat_words"] == len(repeated_ngram_positions(words, 3))
        assert metrics["longest_repeat"] == sum(
            bool(repeated_ngram_positions(words, n)) for n in range(1, len(words))
        )
        covered_positions = [
            pos
            for span in metrics["repeated_spans"]
            for pos in range(span["start"], span["end"])
        ]
        assert covered_positions == sorted(
            repeated_ngram_positions(words, 4)
        ) and metrics["n_covered_words"] == len(covered_positions)


def test_each_threshold_rejects_documents_independently(spark):
    def make_text_with_repeat(n_repeated: int, n_filler: int) -> str:
        return f"{random_text('a', n_repeated)} {random_text('b', n_filler)} {random_text('a', n_repeated)}"

    rows = [
        (1, random_text(1, 50)),
        (2, random_text(1, 49)),
        (3, make_text_with_repeat(20, 60)),
        (4, make_text_with_repeat(25, 50)),
        (5, make_text_with_repeat(26, 48)),
    ]
    rows += [(6, make_text_with_repeat(251, 2008)), (7, "echo " * 100_000)]
    result_df = apply_repetition_rules(create_documents_df(spark, rows))
    assert_rows_equal(
        result_df.select(
            "doc_id", "base_failed", "covered_fraction", "longest_repeat", "kept"
        ).filter("doc_id > 2"),
        [
            (3, False, 0.4, 20, True),
            (4, False, 0.5, 25, False),
            (5, True, 0.52, 26, False),
            (6, False, 0.2, 251, False),
            (7, True, 1.0, 99_999, False),
        ],
    )
    assert_rows_equal(
        result_df.select("doc_id", "base_failed", "kept").filter("doc_id <= 2"),
        [(1, False, True), (2, True, False)],
    )


def test_computes_metrics_for_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, "a b\n \n \na b\na b\r\n<a b>\na b")]
    result_df = apply_repetition_rules(create_documents_df(spark, rows))
    assert_extra_columns_preserved(result_df, "kept")
    results = result_df.collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.n_words == len(words_of(row.text)) and row.word_chars == len(
            "".join(words_of(row.text))
        )
        assert (row.n_dup_lines, row.n_symbols) == (
            (2, 2) if row.doc_id == 1 else (0, 0)
        )
        assert row.kept == (row.n_words >= 50)


def test_empty_input_returns_no_rows(spark):
    assert apply_repetition_rules(create_documents_df(spark, [])).collect() == []
