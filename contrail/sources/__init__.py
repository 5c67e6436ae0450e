"""Readers for history lines, JSON Lines files and event topics."""
