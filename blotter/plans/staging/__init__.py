"""Staging jobs that import and clean delivered files before the warehouse load."""
