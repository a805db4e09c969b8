"""Small test corpora. All texts, addresses and numbers in this package's tests are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Extra columns whose names collide with the operators' intermediate and output columns, with hard-to-handle types.
CONFLICTING_COLUMNS = (
    "doc",
    "size",
    "shard",
    "row",
    "score",
    "suspect",
    "_in0",
    "_range",
    "_salt",
    "runs",
    "spans",
    "Kept",
    "a.b",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words: int, vocabulary: int = 5000, prefix: str = "") -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    to_letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(
        prefix + str(rng.randrange(vocabulary)).translate(to_letters)
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "web"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c", "web"),
        (None, random_text("unnumbered", 60), "books"),
        (None, None, None),
        (9004, random_text("twice", 70), "books"),
        (9004, random_text("twice", 70), "books"),
        (9005, random_text("one", 55), "web"),
        (9005, random_text("other", 55), None),
        (-3, "naïve 😀 text\u00a0with\u2003wide spaces \x00 and 漢字", "web"),
        (9006, random_text("long", 60_000), "books"),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows and add `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(
            [(*row, "web")[:3] for row in rows], num_partitions
        ),
        "doc_id long, text string, source string",
    )
    return df.select(
        "*",
        *(
            F.create_map(F.lit("own"), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def assert_extra_columns_preserved(df: DataFrame, *overwritten_columns: str) -> None:
    """Assert that column names are unique and that only the given extra columns were overwritten."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    preserved_columns = [
        name for name, dtype in df.dtypes if dtype == "map<string,string>"
    ]
    assert preserved_columns == [
        name for name in CONFLICTING_COLUMNS if name.lower() not in overwritten_columns
    ]


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
