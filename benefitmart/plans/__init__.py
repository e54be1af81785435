"""End-to-end jobs that build slices and update the fact table from landing files."""
