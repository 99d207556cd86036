"""Column expressions shared by the jobs: scores, times, text, JSON, row numbering."""
