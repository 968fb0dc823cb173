"""Readers and writers for the shop tables."""
