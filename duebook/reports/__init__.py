"""Analytical reports. Each accepts cleaned data from either Silver or the Gold fact tables."""
