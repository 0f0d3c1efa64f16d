"""Structured Streaming jobs: extract files in, current-state tables out (see ``jobs``)."""
