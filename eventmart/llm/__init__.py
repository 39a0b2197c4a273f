"""Text corpus preparation for language model training: filter, deduplicate, tokenize, store.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``. Unless
an operator documents otherwise:

* Null text is treated as an empty string, and texts are never truncated.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect a result, regardless of their names. An operator that adds columns
  overwrites input columns with the same names and passes the others through.

Nothing else in the library imports this package.
"""
