"""Reading source tables and CSV text, and writing results."""
