"""Operators that prepare large text collections for language-model training.

Each module holds one operator with its general interface; ``jobs`` applies
them to a folder of stored tables.
"""
