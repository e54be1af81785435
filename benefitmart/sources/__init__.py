"""Discover and read input data: Parquet deliveries in landing folders, and folders of named datasets."""
