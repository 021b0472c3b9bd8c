"""DataFrame operators that stay balanced under heavy key skew."""
