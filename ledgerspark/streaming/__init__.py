"""Structured Streaming jobs that keep the current ledger up to date as lines arrive."""

__all__ = []
