"""Preparing a text corpus for training language models.

Archiving raw pages, cleaning, deduplicating and tokenising documents, and
exact vector search.  Every operator takes DataFrames and returns one; the
thin queries in ``marquee.llm.queries`` apply them to the tables of a folder.
"""
