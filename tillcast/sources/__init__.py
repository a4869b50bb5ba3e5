"""I/O for input tables, CSV and text files, persisted results and working directories."""
