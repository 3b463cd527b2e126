"""Query plan patterns that stay parallel under heavy key skew."""
