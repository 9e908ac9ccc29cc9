"""Column expressions, naming rules, and helpers for Arrow batches."""
