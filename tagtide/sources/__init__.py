"""Readers and writers for the input tables, topics, store and lake."""
