"""Market-wide reports over the full history."""
