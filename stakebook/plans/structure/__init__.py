"""Structural analysis of the corporate ownership graph."""
