"""Structured Streaming versions of staging and of the weekly sales and traffic totals."""
