"""Scheduled job that publishes the five ownership reports."""
