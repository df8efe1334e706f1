"""Where data comes from and goes to: staging reads, export-record parsing, catalog tables, JDBC."""
