"""Writing results: published tables, audit tables and check-run history."""
