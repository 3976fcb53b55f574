"""Operators that turn raw pages, documents and chats into training data for language models.

See ``README.md`` in this directory. Nothing else in the library depends on this subpackage.
"""
