"""Preparation of text corpora for language-model training.

Every job reads the table ``documents`` (doc_id, text, ...) and keeps its work in
Spark stages that grow with the number of documents, never with one hot group.
"""
