"""Query plan building blocks that stay parallel under key skew."""
