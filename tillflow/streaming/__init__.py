"""Streaming: triggers, starting and supervising queries, and the standalone jobs."""
