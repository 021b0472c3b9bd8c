"""Multi-step jobs that write to the warehouse: loads, exports, the refresh and its quality gate."""
