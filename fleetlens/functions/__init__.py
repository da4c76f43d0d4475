"""Column expressions, and the NumPy helper that grows and walks a forest inside a task."""
