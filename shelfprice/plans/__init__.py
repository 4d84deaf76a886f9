"""Jobs: compositions of operators with reads and writes against a store."""
