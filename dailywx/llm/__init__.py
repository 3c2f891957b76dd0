"""Preparation of text corpora for language-model training: duplicates, quality, contamination, packing and files.

Every operator takes DataFrames and column names, and works on whole texts.  ``jobs`` applies each of them to the
tables of a folder.
"""
