"""Readers for the landed inputs and writers for all job outputs."""
