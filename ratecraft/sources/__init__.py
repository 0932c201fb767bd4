"""Readers for the input tables and raw text sources."""
