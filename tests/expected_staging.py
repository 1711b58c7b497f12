"""Expected staging results for downloads, computed row by row with Python's csv module."""

import csv
import io


def compute_record_stats(records: list[list]) -> tuple[int, int, int]:
    """Return the row count, null count and total character count."""
    values = [value for record in records for value in record]
    return len(records), values.count(None), sum(len(value or "") for value in values)
