"""Synthetic data with known defects, used to verify that the controls detect them."""
