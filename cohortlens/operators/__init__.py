"""Frame operators and statistics built from DataFrame operations."""
