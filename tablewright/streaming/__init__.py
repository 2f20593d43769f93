"""Incremental jobs that process files as they arrive and survive restarts."""
