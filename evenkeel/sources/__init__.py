"""I/O for input tables, vector files, output folders and journals."""
