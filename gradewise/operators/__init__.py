"""Relational operators over result tables."""
