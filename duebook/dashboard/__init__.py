"""Semantic layer for the payables dashboard: measures, slicers, visuals and reporting views."""
