"""Prepare text corpora for language-model training: extract, filter, deduplicate, redact and pack.

Unless documented otherwise, operators take a DataFrame of documents with ``doc_id`` and ``text``
columns. They all handle edge cases the same way:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Ids are passed through without validation: rows with null or duplicate ids are processed normally.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. Operators that report on documents ignore them; operators that
  filter or transform documents pass them through unchanged.

Nothing else in the library imports this package.
"""
