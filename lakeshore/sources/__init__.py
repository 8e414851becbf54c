"""Reading the source tables and change messages, and reading/writing lake tables."""
