"""General-purpose DataFrame operators that keep tasks small under heavy key skew."""
