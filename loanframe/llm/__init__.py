"""Preparation of text corpora for language-model training.

Each module is one operation on a table of documents, pages or vectors. Operations take
DataFrames and column names; the function named after the job at the end of a module reads
the table from a data folder and applies the operation with production parameters.
"""
