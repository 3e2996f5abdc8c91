"""Queries on who controls a company, directly or through intermediate companies."""
