"""Operators that turn a corpus of documents into training data for language models.

All operators follow these conventions:

- A document table has an integer `doc_id` and a `text` column. Null text is treated as empty.
- "Earlier" means a lower `doc_id`. Rows with a null id sort last.
- Rows with the same id and text are duplicates of one document and get the same result.
- Extra columns may have any name. On a name collision, the output column overwrites the input.
- Empty input produces an empty result with the usual schema.
"""
