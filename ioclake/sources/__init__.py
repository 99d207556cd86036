"""Readers: landed feeds, stored threats, the run ledger, logs and JSON documents."""
