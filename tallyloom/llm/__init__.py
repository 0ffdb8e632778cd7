"""Preparing text corpora and vectors for model training.

Each module holds one operator with a general interface; ``jobs`` applies the
operators to the tables of a data folder.
"""
