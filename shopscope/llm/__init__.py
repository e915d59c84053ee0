"""Operators and jobs for preparing large text corpora as training data.

Each module holds one operator as DataFrame functions; ``jobs`` applies them to the corpus
tables of a data folder.
"""
