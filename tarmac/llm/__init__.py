"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own docstring: what it returns, how
nulls, empty texts and repeated rows are treated, and which parameters bound
its memory.
"""
