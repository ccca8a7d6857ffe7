"""Preparing text for training language models: filtering, de-duplication,
decontamination, privacy, mixing, scoring and formatting of documents.

Each module holds one operator on DataFrames; ``jobs`` applies the operators
to the tables of a folder.
"""
