"""Readers of landed feeds, inbox CSV lines and CSV feed files."""
