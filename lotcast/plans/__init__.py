"""Runnable jobs: each takes a session and the folder holding the feed's tables.

Every job returns a lazy DataFrame over the whole tables; nothing is collected except
single-row scalars such as the default as-of instant.
"""
