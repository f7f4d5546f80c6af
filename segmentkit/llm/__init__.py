"""Operators that turn a text corpus into training data for language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column, and follow these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- `doc_id` may be null or duplicated. When documents are sorted, null ids come last, and a hash of
  the text breaks ties.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Operators that return their input columns pass them through,
  overwriting any that share a name with an output column.

Each operator documents how it handles duplicate rows. Nothing else in the library imports this package.
"""
