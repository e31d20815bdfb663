"""Column expressions for names, paths, numbers and text formats embedded in logs."""
