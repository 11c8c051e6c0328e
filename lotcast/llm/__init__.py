"""Operators that prepare a large text corpus for model training.

Each module holds one operator as DataFrame-to-DataFrame functions; ``queries`` applies
them to stored tables. Nothing outside this package imports it.
"""
