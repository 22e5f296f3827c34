"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface over DataFrames, and
the job that applies it to the tables ``documents``, ``benchmark``, ``labels``
or ``embeddings`` of a dataset folder.
"""
