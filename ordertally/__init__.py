"""Aggregate nested order documents into customer totals, in batch or streaming mode."""

__version__ = "0.1.0"
