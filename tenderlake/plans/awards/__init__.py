"""Award prediction model: estimates which open offers are likely to win."""
