"""Jobs for event ingestion and table maintenance."""
