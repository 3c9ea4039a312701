"""Preparation of text corpora for training language models.

Each module holds one operator with its general interface; ``queries`` holds
the reports that apply them to the tables of a dataset folder. Nothing else
in the library depends on this subpackage.
"""
