"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer `doc_id` and a string `text`. Unless its docstring says otherwise:

- Null text is treated as empty, and text is never truncated.
- Documents are ordered by ascending `doc_id` with nulls last; "earlier" refers to this order. Rows that share
  an id are tied in the ordering, and each is evaluated on its own text.
- Other columns pass through, unless a result column with the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""
