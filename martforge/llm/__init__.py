"""Preparation of text corpora for language-model training: duplicate and
boilerplate removal, rule-based filters, extraction, scans and source mixing.

Every operator takes and returns DataFrames; ``queries`` applies them to the
corpus tables of a folder.
"""
