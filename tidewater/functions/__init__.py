"""Column expressions shared by the jobs: tokenising, parsing and encoding."""
