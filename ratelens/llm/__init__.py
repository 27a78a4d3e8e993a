"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator over ``documents`` (or ``pages``,
``embeddings``) and a job that reads the table from a folder. Operators take
DataFrames with any further columns and return their input rows or texts next
to the decision they made; see each module's docstring for nulls and ties.
"""
