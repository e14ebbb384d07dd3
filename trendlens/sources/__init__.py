"""Readers and writers: landed tables, JSON folders, keyed tables and scratch space."""
