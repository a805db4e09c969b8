"""Quality rules for within-document repetition, measured exactly with a word-level suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.arrays import (
    TokenBatch,
    lengths_to_offsets,
    rebatch_by_size,
    split_words,
)
from weirline.llm.columns import NON_WHITESPACE_PATTERN, AliasedTable, let

_SYMBOL_REGEX = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_covered_words",
    "longest_repeat",
)
_METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    + ", repeated_spans array<struct<start long, end long>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds that a document must meet to be kept. Every occurrence of a repeat counts, including the first."""

    min_words: int = 50
    # Maximum percentage of words covered by repeated trigrams.
    max_repeat_percent: int = 50
    # Maximum fraction of words covered by repeats of at least `min_repeat` words.
    min_repeat: int = 8
    max_covered_fraction: float = 0.4
    # Maximum length, in words, of any repeated passage.
    max_longest_repeat: int = 250


def _build_suffix_array(words: TokenBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array of all texts and, for each k, the ranks of the suffixes by their first 2^k words.

    Each text uses a disjoint alphabet and ends in a unique sentinel, so matches never cross text boundaries.
    Each prefix-doubling round sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    symbols = words.owners * len(words.spellings) + words.ids
    keys = np.insert(symbols, words.bounds[1:], -1 - np.arange(len(words.counts)))
    size = len(keys)
    suffixes = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size, np.int32)
    rank_levels = []
    while len(tied):
        order = np.argsort(keys)
        keys, suffixes[tied] = keys[order], suffixes[tied][order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank = rank.copy()
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        starts = suffixes[tied]
        keys = (
            rank[starts].astype(np.int64) * size
            + rank[starts + (1 << len(rank_levels))]
        )
        rank_levels.append(rank)
    return suffixes, rank_levels


def longest_repeat_lengths(words: TokenBatch) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in the same text.

    This is the depth of the innermost longest-common-prefix (LCP) interval containing the word's suffix: the larger
    of the LCPs with its two neighbours in the suffix array. Occurrences may overlap.
    """
    suffixes, rank_levels = _build_suffix_array(words)
    left, right = suffixes[:-1], suffixes[1:]
    matches_by_level = [np.arange(len(left))]
    for rank in rank_levels:
        pairs = matches_by_level[-1]
        matches_by_level.append(pairs[rank[left[pairs]] == rank[right[pairs]]])
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(rank_levels))):
        pairs = matches_by_level[level + 1]
        rank = rank_levels[level]
        lcp[pairs] += (
            rank[left[pairs] + lcp[pairs]] == rank[right[pairs] + lcp[pairs]]
        ) << level
    depths = np.empty(len(suffixes), np.int64)
    depths[suffixes] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return np.delete(depths, words.bounds[1:] + np.arange(len(words.counts)))


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by any maximal repeat of at least `min_length` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
        )
        > positions
    )


def _covered_spans(is_covered: np.ndarray, words: TokenBatch) -> pa.Array:
    """Return each text's spans of covered words, as word offsets from the start of that text."""
    padded_mask = np.insert(is_covered, words.bounds, False)
    edges = np.flatnonzero(padded_mask[1:] != padded_mask[:-1]).reshape(-1, 2)
    text_offsets = words.bounds + np.arange(len(words.bounds))
    span_offsets = np.searchsorted(edges[:, 0], text_offsets)
    starts, ends = edges.T - np.repeat(text_offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)


def measure_repetition(texts: pa.Array, min_repeat: int) -> pa.StructArray:
    """Compute word counts and repetition metrics for each text. Texts must be non-null."""
    words = split_words(texts)
    repeat_lengths = longest_repeat_lengths(words)
    is_covered = _repeat_coverage_mask(repeat_lengths, min_repeat)
    longest_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeats, words.owners, repeat_lengths)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.bounds])

    char_counts = pc.utf8_length(words.spellings.view(pa.large_string())).to_numpy()
    symbol_counts = pc.count_substring_regex(words.spellings, _SYMBOL_REGEX).to_numpy()
    sums = map(
        sum_per_text,
        (
            char_counts[words.ids],
            symbol_counts[words.ids],
            _repeat_coverage_mask(repeat_lengths, _WINDOW_WORDS),
            is_covered,
        ),
    )
    metrics = [words.counts, *sums, longest_repeats, _covered_spans(is_covered, words)]
    return pa.StructArray.from_arrays(metrics, [*_METRIC_COLUMNS, "repeated_spans"])


def _repetition_metrics(text: Column, min_repeat: int) -> Column:
    @F.arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [measure_repetition(batch["text"], min_repeat) for batch in batches]
        )

    # Mark the UDF as nondeterministic so that Spark doesn't evaluate it again for a filter on the result.
    return compute_metrics.asNondeterministic()(text)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("long")


def apply_repetition_rules(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute metrics on each full text and check them against `limits`. Words are split on ASCII whitespace.

    Adds `n_words`; `word_chars` (code points in words); `n_symbols` (characters in `#*$%&|<>`); `n_dup_lines`
    (non-blank lines that duplicate an earlier line); and `n_repeat_words` (words in repeated trigrams).
    `base_failed` flags too few words or too many repeated words. Also adds `repeated_spans` (the union of long repeats
    as word offset ranges), their `covered_fraction`, `longest_repeat`, and `kept` (whether all rules pass).

    A null or blank text has all-zero metrics and fails the length check. Rows are independent, so no shuffle is needed.
    """
    aliased = AliasedTable(docs)
    metrics_df = aliased.rows.withColumn(
        "measures", _repetition_metrics(aliased.text, limits.min_repeat)
    ).select("*", "measures.*")
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    fraction = F.col("n_covered_words") / F.greatest(n_words, F.lit(1))
    within_limits = (fraction <= limits.max_covered_fraction) & (
        F.col("longest_repeat") <= limits.max_longest_repeat
    )
    return aliased.restore(
        metrics_df,
        n_words=n_words,
        word_chars="word_chars",
        n_symbols="n_symbols",
        n_dup_lines=_count_duplicate_lines(aliased.text),
        n_repeat_words="n_repeat_words",
        base_failed=base_failed,
        repeated_spans="repeated_spans",
        covered_fraction=fraction,
        longest_repeat="longest_repeat",
        kept=~base_failed & within_limits,
    )
