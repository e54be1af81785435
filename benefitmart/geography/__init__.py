"""Reconcile payments and fact tables with the official municipality dimension."""
