"""Reusable relational building blocks for the analyses."""
