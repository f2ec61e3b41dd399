"""Jobs that write tables, including their build order, data quality checks and rerun behavior."""
