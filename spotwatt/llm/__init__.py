"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and ignore other columns
regardless of name. Null text is treated as an empty string. Nothing else in the library depends on this package.
"""
