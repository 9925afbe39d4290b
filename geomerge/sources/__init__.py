"""Data sources: tables, layers, queued payloads, file directories and replays."""
