"""Whole close runs: period close, incremental refresh and the table-level jobs."""
