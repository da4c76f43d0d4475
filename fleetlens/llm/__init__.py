"""Prepare language model training data from web pages and raw documents.

Nothing else in the library depends on this package. Its operators either add columns to the input
DataFrame or return one row per id. Added columns overwrite input columns with the same name.
"""
