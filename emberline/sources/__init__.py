"""Readers and writers for input tables, the landing folder, lake layers and overwritable tables."""
