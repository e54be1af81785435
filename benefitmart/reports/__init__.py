"""Dashboard and policy reports: spending trends, instalment amounts, uplift cost and gender inference."""
