"""Readers and writers at the edges: tables, databases, landing files, topics."""
