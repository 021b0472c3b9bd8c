"""Transformations for each warehouse layer: Bronze (raw), Silver (cleaned) and Gold (star schema)."""
