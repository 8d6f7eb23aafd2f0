"""Incremental and streaming variants of filing ingest, the filing catalog and call scoring."""
