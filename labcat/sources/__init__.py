"""Readers of catalog snapshots and writers of the documents and tables built from them."""
