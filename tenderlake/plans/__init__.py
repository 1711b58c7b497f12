"""Jobs and reports, one package per domain, with entry points in each `queries` module."""
