"""Reusable DataFrame operators over the catalogue's sheets and fact tables."""
