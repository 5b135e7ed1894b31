"""Lightweight ML models for planning data loads and validating the loaded data."""
