"""Data quality checks for loads: constraints, batch validation, row-level findings and reconciliation."""
