"""Text corpus preparation for language-model training.

The operators take a table of documents with an integer ``doc_id`` and a ``text``. Unless
documented otherwise, they all handle edge cases the same way:

- Every row is a document. ``doc_id`` is not a primary key, so null and duplicate ids are passed
  through, and each duplicate row gets its own result.
- Null text is treated as empty. Long texts are processed in full, so task memory is
  proportional to the longest one.
- An empty input produces an empty result with the usual schema.
- Extra columns never affect an operator, whatever their names. Operators that filter or rewrite
  documents preserve them; operators that report on documents drop them.

Nothing else in the library imports this package.
"""
