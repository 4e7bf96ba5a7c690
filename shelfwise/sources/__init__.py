"""Readers for logs, CSV exports and streams, and storage for results."""
