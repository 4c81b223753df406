"""Operators that prepare text for training language models.

Each module holds one operator with its own interface; :mod:`bagspark.llm.jobs`
applies them to the tables of a dataset folder.  Nothing else in the library
imports this package.
"""
