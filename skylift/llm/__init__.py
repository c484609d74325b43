"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library
imports this package, so installing it is optional.
"""

from skylift.session import ship_module_to_executors

ship_module_to_executors(__name__)
