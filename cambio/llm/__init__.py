"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries`` has
the ready-made reports over a folder of tables.
"""
