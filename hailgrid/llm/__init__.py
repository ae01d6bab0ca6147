"""Operators that prepare a text corpus for training a language model.

All operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and follow these conventions:

* A document is identified by ``(doc_id, text)``. Rows that match on both are duplicates and get the same result.
  Rows that share only the id are distinct documents.
* When an operator keeps the earlier of two documents, it orders by id ascending with nulls last, and breaks ties
  by a hash of the text.
* Other columns may have any name and contain nulls. An operator that adds columns passes the input columns through,
  overwriting any whose names match its output columns.
* Texts are never truncated, and empty input produces empty output.

Each operator's docstring describes how it handles null and empty texts.
"""
