"""Operators that turn a text corpus into training data for language models.

Every operator takes documents as a DataFrame with a `text` column; those that compare documents also need
an integer `doc_id`. Nothing else in the library depends on this package.
"""
