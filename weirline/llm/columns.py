"""Column expressions and aliasing helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


class AliasedTable:
    """An input DataFrame with its columns renamed to internal aliases to avoid collisions with intermediate columns."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.private = [f"_in{index}" for index in range(len(self._names))]
        self.rows = df.toDF(*self.private)

    def __getitem__(self, name: str) -> Column:
        lowercase_names = [col_name.lower() for col_name in self._names]
        if name not in lowercase_names:
            raise ValueError(f"the table has no column {name!r}")
        return F.col(self.private[lowercase_names.index(name)])

    @property
    def text(self) -> Column:
        """The `text` column, with nulls replaced by empty strings."""
        return F.coalesce(self["text"].cast("string"), F.lit(""))

    @property
    def doc_id(self) -> Column:
        """The `doc_id` column, cast to long."""
        return self["doc_id"].cast("long")

    @property
    def key(self) -> Column:
        """A document key with no null fields that sorts by id (nulls last), then by text hash."""
        return F.struct(
            self.doc_id.isNull().alias("unnumbered"),
            F.coalesce(self.doc_id, F.lit(0)).alias("id"),
            F.xxhash64(self.text).alias("text_hash"),
        )

    @property
    def tiebreak(self) -> Column:
        """A hash of the non-text columns, of any type, that breaks ties between rows with the same `key`."""
        other_cols = (
            F.col(alias).cast("string")
            for alias, name in zip(self.private, self._names)
            if name.lower() != "text"
        )
        return F.xxhash64(
            F.to_json(F.array(self["text"].isNull().cast("string"), *other_cols))
        )

    def showing(self, *names: str) -> DataFrame:
        """Add copies of the named columns, so an operator can use them without overwriting the input columns."""
        return self.rows.withColumns({name: self[name] for name in names})

    def restore(self, df: DataFrame, **results: Column | str) -> DataFrame:
        """Select the input columns under their original names. `results` replace same-named columns or are appended."""
        result_cols = {
            name: (F.col(col) if isinstance(col, str) else col).alias(name)
            for name, col in results.items()
        }
        columns = []
        for alias, name in zip(self.private, self._names):
            if name.lower() not in results:
                columns.append(F.col(alias).alias(name))
            elif name.lower() in result_cols:
                columns.append(result_cols.pop(name.lower()))
        return df.select(*columns, *result_cols.values())


def deduplicate_by_key(
    df: DataFrame, key: Column | str, *order_by: Column | str
) -> DataFrame:
    """Keep the first row for each key. Each map task shuffles at most one row per key."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"{NON_WHITESPACE_PATTERN}+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), body)[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding the JVM call that `lit` makes for each element."""
    return F.from_json(
        F.lit(json.dumps(list(values), separators=(",", ":"))), f"array<{element_type}>"
    )


def uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient. The `/` operator loses precision for large numbers."""
    return F.call_function("div", dividend, F.lit(divisor))
