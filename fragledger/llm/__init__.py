"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` if they compare
documents. Operators that *add* columns preserve all input rows and columns, but overwrite any input
column that shares a name with an output column. Other operators read only their documented columns.
"""
