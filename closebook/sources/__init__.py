"""Inputs and outputs: declared schemas, readers, validated ingest and CSV data products."""
