"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface (any frame, named id and text
columns); ``queries`` applies them to a table folder with production parameters.
"""
