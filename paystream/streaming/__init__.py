"""Incremental jobs: checkpointed streams, stored tables and change events."""
