"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`fleetrisk.llm.queries`
applies them to whole corpus tables.
"""
