"""Analyses of delays, weather, airports and carriers."""
