"""Jobs: read the tables, chain operators, and write or return the results."""
