"""Data quality audits for source data, load changes and name resolution."""
