"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
``jobs`` runs them over the stored tables. Nothing else in the package depends
on this subpackage.
"""
