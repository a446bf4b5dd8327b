"""I/O for raw files, stored tables and scratch space."""
