"""Readers and writers for the manifest, key metadata, receipts and ledger tables."""
