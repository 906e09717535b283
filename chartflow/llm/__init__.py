"""Preparing text corpora for language-model training.

Each module holds one operator on plain DataFrames; ``queries`` applies them to
the tables of a folder.
"""
