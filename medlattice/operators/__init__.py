"""General-purpose DataFrame operators that remain distributed under heavy data skew."""
