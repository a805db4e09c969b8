import random
from collections import Counter
from os.path import commonprefix

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    words_of,
)
from weirline.llm.line_runs import remove_repeated_lines
from weirline.llm.suffix_array import SuffixArray
from weirline.scaling.execution import materialise


def reference_remove_repeated_lines(
    texts: list[str], min_chars: int, min_copies: int = 5
) -> list[str]:
    seen, results, run_counts = set(), [], Counter()
    for text in texts:
        lines = tuple(filter(words_of, text.split("\n")))
        run_counts.update(
            lines[start:end] for end in range(len(lines) + 1) for start in range(end)
        )
    for text in texts:
        lines = text.split("\n")
        non_blank, duplicates = [
            line_no for line_no, line in enumerate(lines) if words_of(line)
        ], set()
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                run = tuple(lines[line_no] for line_no in non_blank[start:end])
                if run in seen and (
                    len("".join(run)) >= min_chars or run_counts[run] >= min_copies
                ):
                    duplicates.update(range(start, end))
                seen.add(run)
        removed = {
            line_no
            for i in duplicates
            for line_no in range(non_blank[i], non_blank[i + (i + 1 in duplicates)] + 1)
        }
        results.append(
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            )
        )
    return results


def test_full_suffix_array_order_and_lcp_match_sorted_suffixes(spark):
    sequences = [
        [2, 1, 3, 1, 3, 1],
        [1] * 13,
        [3, 1, 3, 1, 3, 1, 3, 2, 1],
        [1] * 11 + [2],
        [2, 1, 3],
    ]
    symbols = [
        (doc, pos, symbol)
        for doc, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    symbols_df = materialise(
        spark.createDataFrame(symbols, "doc long, at int, rank0 long")
    )
    entries = sorted(
        SuffixArray(symbols_df, depth=13)
        .entries()
        .select("slot", "first.doc", "first.at", "lcp")
        .collect()
    )
    expected = sorted({tuple(sequences[doc][pos:]) for doc, pos, _ in symbols})
    assert [
        (entry.slot, tuple(sequences[entry.doc][entry.at :])) for entry in entries
    ] == list(enumerate(expected))
    assert [entry.lcp for entry in entries] == [
        len(commonprefix(pair)) for pair in zip([(), *expected], expected)
    ]


@pytest.mark.parametrize(
    "min_chars, options",
    [(1, {}), (7, {}), (7, {"min_copies": 250}), (7, {"min_copies": 9999})],
)
def test_line_removal_matches_brute_force_reference(spark, min_chars, options):
    rng = random.Random(min_chars)
    lines = ["a", "a", "a", "b", "b", "cc", "é😀é", "a long line", "", " "]
    texts = [
        "\n".join(
            rng.choice([*lines, f"own {rng.random()}"]) for _ in range(index % 30)
        )
        for index in range(120)
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(texts))), min_chars, **options
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        enumerate(reference_remove_repeated_lines(texts, min_chars, **options)),
    )


def test_removes_short_line_shared_by_many_documents(spark):
    footer = "Thank you for reading our page"
    footer_rows = [(index, f"own {index}\n{footer}") for index in range(300)]
    rare_line_rows = [
        (300, f"{footer}\nYes."),
        (301, f"{footer}\nYes."),
        *[(302, "Yes.")] * 9,
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, footer_rows + rare_line_rows)
    )
    expected = [footer_rows[0], *((index, f"own {index}") for index in range(1, 300))]
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        expected + [(doc_id, "Yes.") for doc_id, _ in rare_line_rows],
    )


def test_removes_later_duplicates_as_maximal_runs_and_preserves_edge_case_rows(
    spark, as_if_large
):
    first = "This line is too short to go alone."
    second = "And so is this one, by itself."
    passage = random_text(1, 60)
    long_text = "\n".join(random_text(index, 20) for index in range(3000))
    cases = [
        (1, f"{first}\n{second}\n{passage}", f"{first}\n{second}\n{passage}", []),
        (2, f"{first}\nown\n{passage}\n", f"{first}\nown\n", [(2, 3)]),
        (3, f"\n{first}\n\n{second}\n{passage}\nend", "\nend", [(1, 5)]),
        (None, passage, "", [(0, 1)]),
        (4, long_text, long_text, []),
        (5, f"top\n{long_text}", "top", [(1, 3001)]),
    ]
    cases += cases[1:2] + [
        (doc_id, text, text, []) for doc_id, text, _ in edge_case_rows()
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    assert_extra_columns_preserved(result_df)
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.removed_runs)))
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, text, runs) for doc_id, _, text, runs in cases), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
