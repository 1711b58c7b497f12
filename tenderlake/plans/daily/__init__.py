"""The daily pipeline, from downloads to predictions."""
