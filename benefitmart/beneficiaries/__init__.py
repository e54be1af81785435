"""Beneficiary-level analytics: distinct counts, retention and churn, and payment locations."""
