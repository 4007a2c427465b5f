"""Corpus preparation for language-model training data.

One module per operator; ``jobs`` applies each to the tables of a folder.
"""
