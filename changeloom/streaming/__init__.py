"""Streaming query execution and the live tables that those queries maintain."""
