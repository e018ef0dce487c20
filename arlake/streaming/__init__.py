"""Structured Streaming intake of ledger pulls."""

__all__ = []
