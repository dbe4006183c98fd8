"""Column expressions that must stay consistent across jobs."""
