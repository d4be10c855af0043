"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames;
`queries` applies them to the stored tables with production settings.
"""
