"""The typed, deduplicated star schema: three fact tables and three dimension tables."""
