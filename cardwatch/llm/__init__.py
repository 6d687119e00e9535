"""Preparing text, pages, conversations and vectors for model training, as Spark jobs.

Each module holds one operator with its own interface on DataFrames; ``queries``
applies them to whole tables.  Nothing else in the library imports this package.
"""
