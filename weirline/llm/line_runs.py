"""Corpus-wide deduplication of runs of consecutive lines, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.columns import NON_WHITESPACE_PATTERN, AliasedTable
from weirline.llm.suffix_array import SuffixArray, with_rank
from weirline.scaling.execution import (
    checkpoint_scope,
    materialise_with_metrics,
    staged,
)
from weirline.scaling.joins import find_hot_keys, lookup_join, salted_join

_LINE_ID_COLUMNS = ("id_high", "id_low")


def _explode_lines(df: DataFrame, text: Column) -> DataFrame:
    """Return one row per non-blank line, with a 128-bit hash id. `at` indexes non-blank lines and `line` all lines."""
    indexed_lines = F.transform(
        F.split(text, "\n"),
        lambda line, index: F.struct(index.alias("line"), line.alias("text")),
    )
    non_blank_lines = F.filter(
        indexed_lines, lambda entry: entry["text"].rlike(NON_WHITESPACE_PATTERN)
    )
    line_text = F.col("entry.text")
    id_cols = (
        F.xxhash64(F.lit(seed), line_text).alias(name)
        for seed, name in enumerate(_LINE_ID_COLUMNS)
    )
    lines_df = df.select("doc", F.posexplode(non_blank_lines).alias("at", "entry"))
    return lines_df.select(
        "doc", "at", "entry.line", F.length(line_text).alias("chars"), *id_cols
    )


def _find_repeated_lines(lines_df: DataFrame, min_chars: int) -> DataFrame:
    """Return the lines that occur more than once. Unique lines can't be in a duplicate run, so they are left as gaps.

    `needed` is the number of lines from this one required to reach `min_chars`, or the available lines plus one if a gap
    comes first. Any run that reaches `min_chars` is thus covered by sub-runs that do too, of at most max(`needed`) lines.
    """
    duplicate_ids_df = (
        lines_df.groupBy(*_LINE_ID_COLUMNS)
        .count()
        .filter(F.col("count") > 1)
        .select(*_LINE_ID_COLUMNS)
    )
    symbols_df = (
        with_rank(lines_df, duplicate_ids_df, "rank0")
        .drop(*_LINE_ID_COLUMNS)
        .distinct()
    )
    doc_window = Window.partitionBy("doc").orderBy("at")
    run_id = F.col("at") - F.row_number().over(doc_window)
    symbols_df = symbols_df.withColumns(
        {"stretch": run_id, "offset": F.sum("chars").over(doc_window) - F.col("chars")}
    )
    lookahead_window = (
        Window.partitionBy("doc", "stretch")
        .orderBy("offset")
        .rangeBetween(0, min_chars - 1)
    )
    lines_needed = F.count("*").over(lookahead_window) + (
        F.sum("chars").over(lookahead_window) < min_chars
    ).cast("int")
    return symbols_df.select("doc", "at", "line", "rank0", lines_needed.alias("needed"))


def _flag_frequent_lines(symbols_df: DataFrame, min_copies: int) -> DataFrame:
    """Add a `common` flag that is true for lines occurring at least `min_copies` times and null otherwise.

    A line occurs at least as often as any run containing it, so these lines cover every run that meets the threshold.
    """
    frequent_df = (
        symbols_df.groupBy("rank0").count().filter(F.col("count") >= min_copies)
    )
    return lookup_join(
        symbols_df, frequent_df.select("rank0", F.lit(True).alias("common")), ["rank0"]
    )


def _merge_matches_into_runs(matches_df: DataFrame) -> DataFrame:
    """Merge each document's long or frequent matches into `runs` of line ranges [`start`, `end`)."""
    doc_window = Window.partitionBy("doc").orderBy("at")
    match_length = F.col("match")
    match_end = F.col("at") + F.when(
        match_length >= F.col("needed"), match_length
    ).when(F.col("common") & (match_length > 0), 1)
    duplicates_df = matches_df.withColumn(
        "reached", F.max(match_end).over(doc_window)
    ).filter(F.col("reached") > F.col("at"))
    numbered_df = duplicates_df.withColumn(
        "number", F.col("at") - F.row_number().over(doc_window)
    )
    line_range = F.struct(
        F.min("line").alias("start"), (F.max("line") + 1).alias("end")
    )
    runs_df = numbered_df.groupBy("doc", "number").agg(line_range.alias("run"))
    return runs_df.groupBy("doc").agg(F.sort_array(F.collect_list("run")).alias("runs"))


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def build_run_mask(run: Column, index: Column) -> Column:
        gap_length = run["start"] - F.coalesce(F.get(runs, index - 1)["end"], F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(False), gap_length),
            F.array_repeat(F.lit(True), run["end"] - run["start"]),
        )

    deletion_mask = F.flatten(F.transform(runs, build_run_mask))
    remaining_lines = F.zip_with(
        F.split(text, "\n"),
        deletion_mask,
        lambda line, is_deleted: F.when(is_deleted, None).otherwise(line),
    )
    return F.array_join(remaining_lines, "\n")


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 50, min_copies: int = 5
) -> DataFrame:
    """Remove from `text` every run of lines that also occurs earlier, unless it is both short and rare.

    A run is removed if it has at least `min_chars` characters or occurs at least `min_copies` times in the corpus,
    including the first occurrence. Other repeats are treated as coincidental. Occurrences are ordered by document id,
    then by position in the document, so the first occurrence of every line is kept. `removed_runs` lists the removed
    line ranges, zero-based and end-exclusive.

    A suffix array over all documents' line ids gives the longest match with earlier lines starting at each line.
    Prefix doubling stops once all sorted prefixes span `min_chars`. A longer run is the union of overlapping sub-runs
    of that depth, so maximal runs of any length are found in full.

    Lines are split on line feeds and compared exactly. Blank lines neither count towards nor interrupt a run, and are
    removed only inside one. Text with no removals, including null, is returned unchanged; fully removed text becomes
    empty. Rows with the same id and text are treated as one document and all get the same result. Other ties are
    broken by text hash.
    """
    if min_chars < 1 or min_copies < 1:
        raise ValueError("min_chars and min_copies must be at least 1")
    aliased = AliasedTable(docs)
    keyed_df = aliased.rows.withColumn("doc", aliased.key)
    with checkpoint_scope(docs.sparkSession) as retain:
        with staged(_explode_lines(keyed_df, aliased.text)) as lines_df:
            symbols_df, metrics = materialise_with_metrics(
                _find_repeated_lines(lines_df, min_chars), depth=F.max("needed")
            )
            hot_keys = find_hot_keys(lines_df.filter(F.col("at") == 0), ["doc"])
        suffix_array = SuffixArray(
            _flag_frequent_lines(symbols_df, min_copies), metrics["depth"] or 1
        )
        deletions_df = retain(
            _merge_matches_into_runs(suffix_array.with_earlier_match())
        )
    joined_df = salted_join(keyed_df, deletions_df, ["doc"], "left", hot_keys)
    runs = F.col("runs")
    return aliased.restore(
        joined_df,
        text=F.when(runs.isNull(), aliased["text"]).otherwise(
            _remove_line_runs(aliased.text, runs)
        ),
        removed_runs=F.coalesce(runs, F.array()),
    )
