"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and packing.

Operators read documents from the ``doc_id`` and ``text`` columns. Reporting operators return only their own
output columns, while filtering and upsampling operators preserve the input schema, so additional input columns
can have any name. Null text is always treated as an empty string.
"""
