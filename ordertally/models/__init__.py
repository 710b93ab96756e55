"""Spark MLlib models trained on order data."""
