"""End-to-end jobs: each reads a table folder and returns its result as a DataFrame."""
