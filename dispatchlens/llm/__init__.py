"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame and returns one row per input row. ``queries`` applies them to a
folder of tables. Nothing else in the library depends on this package.
"""
