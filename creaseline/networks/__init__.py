"""Iterative and graph algorithms for ratings and community detection."""
