"""Hexloom turns raw smart-contract logs, transactions and traces into decoded Spark tables."""

__version__ = "0.1.0"
