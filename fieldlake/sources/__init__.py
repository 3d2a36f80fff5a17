"""Readers for the raw inputs and API pages, sinks and catalog helpers."""
