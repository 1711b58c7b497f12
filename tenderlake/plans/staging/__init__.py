"""Ingestion of monthly downloads into string-typed staging tables."""
