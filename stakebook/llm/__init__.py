"""Operators that turn a corpus of documents or conversations into training data.

Document operators accept any DataFrame with an integer ``doc_id`` and a ``text`` column. All of
them handle edge cases as follows, with operator-specific behavior noted in each docstring:

- Null text is treated as empty, and text is always processed in full.
- Every row is a document, even if its ``doc_id`` is null or duplicated.
- Empty input produces an empty result.
- Extra columns never collide with an operator's own. Reporting operators ignore them; operators
  that filter or repeat rows pass them through unchanged.

``queries`` applies each operator to the tables in a data directory.
"""
