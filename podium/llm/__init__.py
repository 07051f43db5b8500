"""Operators that prepare text and vectors for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies them
to the whole tables of a landing folder. Nothing outside this package imports it.
"""
