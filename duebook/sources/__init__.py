"""Readers for input tables and CSV extracts, and storage for job outputs."""
