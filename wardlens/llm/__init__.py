"""Operators that prepare a text corpus for training language models.

Operators take a table of documents with ``doc_id`` and ``text`` columns, and read no other columns unless
documented. Each module defines one operator, followed by the job that applies it to a directory of tables. Jobs
never overwrite existing output. The rest of the library does not depend on this package.
"""
