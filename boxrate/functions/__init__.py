"""Column expressions used across the jobs (lane ids, date ranges)."""
