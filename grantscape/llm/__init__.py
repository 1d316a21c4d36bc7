"""Operators that prepare training text for language models.

Each module holds one operator working on any DataFrame with an id and a text (or
url, html) column; ``jobs`` applies them to landed tables.  Text work runs in Arrow
batches with numpy inside the tasks, or in Spark SQL functions alone where a module
says so; Spark partitions and shuffles the data in every case.

Conventions shared by all operators: an operator reads only the columns it is told
to use, so further columns of any name do no harm; a null text counts as empty; an
empty table gives an empty result with the same columns.
"""
