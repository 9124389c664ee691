"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface;
``queries`` applies them to the tables of a folder with production settings.
Nothing outside this subpackage imports it.
"""
