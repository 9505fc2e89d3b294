"""Operators for preparing a text corpus for language-model training.

Each module holds one operator as functions from DataFrames to a DataFrame:
language identification, near-duplicate and repeated-passage removal,
benchmark decontamination, credential scans, token counts, source mixing,
sharding and quality scoring.  ``queries`` applies them to the tables of a
data folder.  Documents are rows of ``doc_id`` and ``text``; further columns
pass by untouched, whatever their names.
"""
