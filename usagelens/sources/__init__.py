"""Readers of the landed feeds and of the stored event table, and the event table sink."""
