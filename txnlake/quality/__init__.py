"""Data quality gate, table assertions and feed diagnostics."""
