"""Cluster rare spelling variants of a word under its canonical spelling.

Word pairs at edit distance 1 are those accepted by composing the vocabulary's acceptor, a single-edit transducer and
the acceptor again. No task holds the full automaton. An edit leaves one half of a word unchanged, so each first half
and each second half defines an initial state, and the remainder is composed and enumerated from each of those states.
"""

import string
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.automata import MinimalDFA, find_one_edit_pairs
from weirline.llm.columns import AliasedTable
from weirline.scaling.execution import (
    checkpoint_scope,
    materialise,
    materialise_with_metrics,
)
from weirline.scaling.joins import LookupTable, salted_join

LETTER_CHAR_CLASS = r"[A-Za-zÀ-ÿ]"

# Words in a partition share a prefix (`before`) and suffix (`after`). The `rest` has `size` or `size + 1` letters.
_PARTITION_KEY = ("before", "after", "size")

_PAIRS_PER_BATCH = 1 << 16


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, char_class: str = LETTER_CHAR_CLASS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` characters from `char_class`.

    Only A to Z are lowercased. Null and empty texts yield no words, long texts are not truncated, and duplicate rows
    are counted each time.
    """
    source = AliasedTable(docs)
    raw_word = F.col("run")
    matches = F.regexp_extract_all(
        source.text, F.lit(f"{char_class}{{{max(min_length, 1)},}}+"), 0
    )
    matches_df = source.rows.select(
        source.doc_id.alias("doc_id"), F.explode(matches).alias("run")
    )
    ascii_lowered = F.translate(
        raw_word, string.ascii_uppercase, string.ascii_lowercase
    )
    word = F.when(
        F.length(raw_word) == F.octet_length(raw_word), F.lower(raw_word)
    ).otherwise(ascii_lowered)
    return matches_df.select("doc_id", word.alias("word"))


def _member_struct(
    prefix: Column, suffix: Column, size: Column, rest: Column
) -> Column:
    return F.struct(
        prefix.alias("before"),
        suffix.alias("after"),
        size.alias("size"),
        rest.alias("rest"),
    )


def _split_partitions(members: DataFrame) -> DataFrame:
    """Assign each member to two subpartitions, so that members at edit distance 1 share at least one."""
    prefix, suffix, size, rest = map(F.col, (*_PARTITION_KEY, "rest"))
    head = F.shiftright(size, 1)
    tail = size - head
    by_head = _member_struct(
        F.concat(prefix, F.left(rest, head)), suffix, tail, F.substr(rest, head + 1)
    )
    by_tail = _member_struct(
        prefix,
        F.concat(F.right(rest, tail), suffix),
        head,
        F.left(rest, F.length(rest) - tail),
    )
    return members.select(
        F.inline(
            F.when(head > 0, F.array(by_head, by_tail)).otherwise(F.array(by_head))
        )
    )


def build_initial_states(words: DataFrame, max_words: int) -> DataFrame:
    """Return the partitions with their `rests`, splitting any over `max_words` words until one letter remains."""
    word, empty = F.col("word"), F.lit("")
    as_shorter, as_longer = (
        _member_struct(empty, empty, F.length(word) - extra, word) for extra in (0, 1)
    )
    members = words.select(F.inline(F.array(as_shorter, as_longer)))
    finalised = []
    while True:
        members = materialise(_split_partitions(members))
        partition_counts = (
            members.filter(F.col("size") > 1).groupBy(*_PARTITION_KEY).count()
        )
        oversized = LookupTable(
            partition_counts.filter(F.col("count") > max_words).drop("count")
        )
        if not oversized.size:
            partitions = reduce(DataFrame.unionByName, finalised, members).groupBy(
                *_PARTITION_KEY
            )
            return partitions.agg(F.collect_set("rest").alias("rests"))
        finalised.append(oversized.join_to(members, _PARTITION_KEY, "anti"))
        members = oversized.join_to(members, _PARTITION_KEY, "semi")


def _accepted_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def find_partition_pairs(
        before: str, after: str, size: int, rests: list[str]
    ) -> Iterator[tuple[str, str]]:
        dfa = MinimalDFA()
        input_state = dfa.add(rests)
        output_state = dfa.add(rest for rest in rests if len(rest) == size)
        return (
            (before + a + after, before + b + after)
            for a, b in find_one_edit_pairs(dfa, input_state, output_state)
        )

    partitions = (row.as_py() for batch in batches for row in batch.to_struct_array())
    pairs = (
        pair for partition in partitions for pair in find_partition_pairs(**partition)
    )
    while chunk := list(islice(pairs, _PAIRS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column, pa.string()) for column in zip(*chunk)], ["word", "other"]
        )


def find_single_edit_pairs(words: DataFrame, max_words: int = 10_000) -> DataFrame:
    """Return each pair of words that differ by one inserted, deleted or replaced code point, as `word` and `other`.

    Each pair appears once. `max_words` limits the size of each automaton a task builds and does not affect the result.
    """
    partitions = build_initial_states(
        words.filter(F.isnotnull("word")), max_words
    ).filter(F.size("rests") > 1)
    return partitions.mapInArrow(
        _accepted_pairs, "word string, other string"
    ).distinct()


def _with_canonical_forms(
    vocabulary: DataFrame, pairs: DataFrame, dominance: float
) -> DataFrame:
    # A word has only a few neighbours per letter of the alphabet, so these joins have no hot keys.
    swapped = F.struct(F.col("other").alias("word"), F.col("word").alias("other"))
    symmetric_pairs = pairs.select(
        F.inline(F.array(F.struct("word", "other"), swapped))
    )
    most_frequent = F.min(F.struct((-F.col("n")).alias("rank"), "other", "n"))
    neighbours = symmetric_pairs.join(
        vocabulary.withColumnRenamed("word", "other"), "other"
    ).groupBy("word")
    joined = vocabulary.join(
        neighbours.agg(F.count("*").alias("n_near"), most_frequent.alias("best")),
        "word",
        "left",
    )
    canonical = F.when(F.col("best.n") >= F.col("n") * dominance, F.col("best"))
    n_near = F.coalesce("n_near", F.lit(0)).alias("n_near")
    return joined.select(
        "word",
        canonical["other"].alias("form"),
        "n",
        n_near,
        canonical["n"].alias("form_n"),
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the `root` of each word that has a `form` by pointer jumping, doubling the hops covered per iteration."""
    roots = word_forms.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = salted_join(roots, roots.toDF("root", "onward"), ["root"], "left")
        joined, metrics = materialise_with_metrics(joined, moved=F.count("onward"))
        roots = joined.select("word", F.coalesce("onward", "root").alias("root"))
        if not metrics["moved"]:
            return roots


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    max_words: int = 10_000,
) -> DataFrame:
    """Group spellings, returning one row per `word` with at least `min_length` code points and `min_count` occurrences.

    `n` is the word's frequency and `n_near` is the number of qualifying words at edit distance 1. `form` is the most
    frequent of those neighbours if its frequency (`form_n`) is at least `dominance` times `n`, and null otherwise. Ties
    are broken by code point order. `root` is the end of the chain of forms and is shared by all words in a group.

    Null words and other columns are ignored. There is no maximum word length, and empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    source = AliasedTable(occurrences)
    counts = source.rows.groupBy(source["word"].alias("word")).agg(
        F.count("*").alias("n")
    )
    # A single condition on the counts prevents predicate pushdown, which would compute every word a second time.
    in_vocabulary = F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    with checkpoint_scope(occurrences.sparkSession) as retain:
        vocabulary = materialise(counts.filter(in_vocabulary))
        word_forms = materialise(
            _with_canonical_forms(
                vocabulary, find_single_edit_pairs(vocabulary, max_words), dominance
            )
        )
        result = word_forms.join(_resolve_roots(word_forms), "word", "left").withColumn(
            "root", F.coalesce("root", "word")
        )
        return retain(result.select("word", "form", "root", "n", "n_near", "form_n"))
