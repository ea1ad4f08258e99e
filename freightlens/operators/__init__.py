"""Relational operators that handle key skew."""
