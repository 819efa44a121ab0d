"""Readers and writers: landed tables, CSV, partitioned stores, run manifests."""
