"""Reusable DataFrame operators: ranking, nesting, blocked pair scoring, nearest centres,
segmentation, text weighting, metrics and graph views."""
