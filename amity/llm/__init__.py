"""Preparing training data for language models.

Each module holds one operator on DataFrames of documents, vectors or web
pages; ``queries`` applies them to the tables of a folder.
"""
