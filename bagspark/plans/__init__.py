"""End-to-end jobs: each reads the tables of a dataset folder and returns its result."""
