"""I/O for raw inputs, results and intermediate data."""
