"""Readers and writers for the bank's tables, page archive and manifests."""
