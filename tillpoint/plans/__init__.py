"""Jobs that read store tables from a location and run operators, with their SQL statements."""
