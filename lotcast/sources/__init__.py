"""Readers and writers: the feed's tables, landed CSV snapshots, published predictions."""
