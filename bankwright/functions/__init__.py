"""Column-to-Column helpers.  All are built-in Spark expressions (no UDFs)."""
