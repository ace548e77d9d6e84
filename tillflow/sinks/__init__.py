"""Sinks: file appends, topic publishing, and snapshot and upsert tables that are idempotent per batch."""
