"""Data sources and sinks: raw tables, stored tables, the queue and the workspace."""
