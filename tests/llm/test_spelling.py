"""Tests for spelling variant grouping. All misspellings are synthetic."""

import random
from collections.abc import Collection
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.rows import table
from weirline.llm.automata import MinimalDFA, find_one_edit_pairs
from weirline.llm.spelling import (
    group_spellings,
    build_initial_states,
    find_single_edit_pairs,
    extract_word_occurrences,
)

WORD_LISTS = st.sets(st.text("abé", max_size=6), max_size=60)


def reference_neighbours(words: Collection[str]) -> dict[str, set[str]]:
    """Map each word to its neighbours at edit distance 1 by enumerating every edit."""
    vocabulary = set(words)
    alphabet = {"", *"".join(words)}

    def generate_edits(word: str) -> set[str]:
        return {
            word[:pos] + char + word[pos + n_deleted :]
            for pos in range(len(word) + 1)
            for n_deleted in (0, 1)
            for char in alphabet
        }

    return {word: (generate_edits(word) & vocabulary) - {word} for word in vocabulary}


def reference_pairs(words: Collection[str]) -> list[tuple[str, str]]:
    pairs = (
        (word, neighbour)
        for word, neighbours in reference_neighbours(words).items()
        for neighbour in neighbours
    )
    return sorted(
        (word, neighbour)
        for word, neighbour in pairs
        if (-len(word), word) < (-len(neighbour), neighbour)
    )


def reference_groups(counts: dict[str, int], dominance: int = 5) -> list[tuple]:
    neighbours = reference_neighbours(counts)
    forms = {}
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = (
            most_frequent
            if candidates and counts[most_frequent] >= dominance * counts[word]
            else None
        )

    def find_root(word: str) -> str:
        return word if forms[word] is None else find_root(forms[word])

    return [
        (w, forms[w], find_root(w), n, len(neighbours[w]), counts.get(forms[w]))
        for w, n in counts.items()
    ]


@settings(deadline=None, database=None)
@given(words=WORD_LISTS.filter(len))
def test_dfa_has_one_state_per_distinct_suffix_set(words):
    dfa = MinimalDFA()
    dfa.add(words)
    prefixes = {word[:length] for word in words for length in range(len(word) + 1)}
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for prefix in prefixes
    }
    assert len(dfa.arcs) == len(suffix_sets)


@settings(deadline=None, max_examples=300, database=None)
@given(words=WORD_LISTS)
def test_finds_each_single_edit_pair_once(words):
    dfa = MinimalDFA()
    initial_state = dfa.add(words)
    assert sorted(
        find_one_edit_pairs(dfa, initial_state, initial_state)
    ) == reference_pairs(words)


def test_splits_skewed_prefix_without_losing_pairs(spark, either_route):
    rng = random.Random(1)
    skewed_words = {
        "sharedstart" + "".join(suffix) for suffix in product("abc", repeat=5)
    }
    words = skewed_words | {
        "".join(rng.choices("abÿ😀", k=rng.randrange(8))) for _ in range(500)
    }
    words_df = table(
        spark, "word string", [(word,) for word in (*words, None, *skewed_words)]
    )
    assert sorted(
        map(tuple, find_single_edit_pairs(words_df, max_words=30).collect())
    ) == reference_pairs(words)
    assert (
        build_initial_states(words_df.distinct(), 30)
        .agg(F.max(F.size("rests")))
        .first()[0]
        <= 30
    )


def test_forms_and_roots_match_reference(spark):
    rng = random.Random(2)
    counts = {
        "".join(rng.choices("abé", k=rng.randint(2, 6))): 2 ** rng.randrange(7)
        for _ in range(400)
    }
    counts |= {"z" * (3 + step): 2 << step for step in range(10)}
    counts_df = table(spark, "word string, n int", [*counts.items(), (None, 9)])
    occurrences_df = counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS n", "'own' AS form"
    )
    vocabulary = {
        word: count for word, count in counts.items() if len(word) >= 3 and count >= 2
    }
    assert_rows_equal(
        group_spellings(occurrences_df, min_length=3, min_count=2, dominance=2),
        reference_groups(vocabulary, 2),
    )


def test_lowercases_only_ascii_letters(spark):
    docs_df = create_documents_df(
        spark, [(1, "ÉCOLE, École's 2×3 naïve-Жук"), (None, "Ab"), (2, None), (3, "")]
    )
    words = ["École", "École", "s", "×", "naïve"]
    assert_rows_equal(
        extract_word_occurrences(docs_df),
        [*((1, word) for word in words), (None, "ab")],
    )


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "ab" * 20_000
    rows = [
        (1, "Colours colours " * 3 + f"{long_word} " * 5),
        *[(2, "colors")] * 2,
        (3, f"colous {long_word[1:]}"),
        *edge_case_rows(),
    ]
    expected = [
        ("colours", None, "colours", 6, 2, None),
        ("colors", None, "colors", 2, 2, None),
        ("colous", "colours", "colours", 1, 2, 6),
        ("spaces", None, "spaces", 1, 0, None),
        (long_word, None, long_word, 5, 1, None),
        (long_word[1:], long_word, long_word, 1, 1, 5),
    ]
    assert_rows_equal(
        group_spellings(
            extract_word_occurrences(create_documents_df(spark, rows)), min_count=1
        ),
        expected,
    )


def test_handles_empty_input_and_rejects_invalid_dominance(spark):
    occurrences_df = extract_word_occurrences(create_documents_df(spark, []))
    assert group_spellings(occurrences_df).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(occurrences_df, dominance=1)
