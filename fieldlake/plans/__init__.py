"""Pipelines composing the operators into the lake's tables and reports."""
