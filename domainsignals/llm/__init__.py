"""Operators that turn raw documents into training data for language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the tables of
a data folder.
"""
