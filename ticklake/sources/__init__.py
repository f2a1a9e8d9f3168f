"""Readers of the input tables and of the snapshot drop folder."""
