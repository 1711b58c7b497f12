"""Data quality audits for source drift and referential integrity."""
