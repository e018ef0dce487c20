"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns one; nothing else in the library
imports this package.
"""
