"""Operators that turn a text corpus into language-model training data.

One module per operator; ``queries`` applies each to a folder of tables.
Nothing else in the package imports this subpackage.
"""
