"""Column expressions and helpers for parsing raw text, currency conversion and local dates."""
