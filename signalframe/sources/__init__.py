"""Readers and stores for input files, prepared tables, saved models and keyed tables."""
