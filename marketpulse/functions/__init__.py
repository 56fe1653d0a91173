"""Column expressions shared by the jobs: parsing, time arithmetic, hashing, text."""
