"""Column expressions shared by every table builder."""
