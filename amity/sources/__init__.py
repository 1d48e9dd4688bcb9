"""Readers for the raw exports, the pair requests and saved stage outputs."""
