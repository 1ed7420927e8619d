"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, web pages or vectors;
``corpus_jobs`` applies them to the tables of a data folder. Nothing else in the
library imports this subpackage.
"""
