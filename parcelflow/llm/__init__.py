"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the
``documents``, ``labels``, ``benchmark`` and ``conversations`` tables of a data
folder. The rest of the library does not depend on this package.
"""
