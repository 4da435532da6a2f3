"""I/O for input tables, mark sheet files, stored tables and scratch storage."""
