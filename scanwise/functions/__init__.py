"""Column expressions shared by the audit jobs: exact rounding, classes, ordering."""
