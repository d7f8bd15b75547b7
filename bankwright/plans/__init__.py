"""End-to-end jobs.  Each takes a session and the folder holding the bank's tables."""
