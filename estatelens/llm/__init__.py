"""Preparation of text corpora for language-model training.

Every operator takes and returns Spark DataFrames; ``queries`` holds the jobs
over the standard tables.
"""
