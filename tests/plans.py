"""Helpers for inspecting a DataFrame's physical plan and shuffle metrics."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = map(node.children().apply, range(node.children().size()))
    for child in children:
        yield from _walk_plan(child)


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute the query and return the column names and number of records written for each shuffle."""
    df.collect()
    exchanges = (
        node
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    )
    return [
        (
            list(node.schema().names()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in exchanges
    ]
