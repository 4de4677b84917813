"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface; `reports` applies them
to the tables `documents`, `pages`, `benchmark` and `labels` of a folder.
"""
