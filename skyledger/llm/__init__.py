"""Preparation of text corpora for language-model training.

Cleaning, near-duplicate and passage removal, secret scans, URL rules, source
mixing, packing, web archives and vector search.  Nothing else in the library
imports this package.
"""
