"""Micro-batch ingestion: the load jobs and running reports on streams."""
