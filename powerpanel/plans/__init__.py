"""Whole pipelines assembled from the operators over one folder of raw tables."""
