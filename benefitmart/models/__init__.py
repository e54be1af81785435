"""Models for name-based gender inference, spend forecasting, exit prediction, peer clustering and outlier detection."""
