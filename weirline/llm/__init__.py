"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text`. Unless its docstring says otherwise:

- null text is treated as empty, and a null `doc_id` sorts last;
- text is never truncated, but each document must fit in a task's memory;
- every input row is treated as a document, including duplicate rows;
- other columns pass through, except that an output column overwrites an input column of the same name;
- empty input returns an empty DataFrame with the usual schema.

Intermediate results are checkpointed to `spark.checkpoint.dir`, so they survive executor loss.
"""
