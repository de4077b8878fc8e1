"""Exact reports on wikis, pages and editors."""
