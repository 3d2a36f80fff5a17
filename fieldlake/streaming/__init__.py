"""Structured Streaming versions of the loads.

Each job reads new Bronze files or fetched pages as a stream, keeps its
progress in a checkpoint under the shared folder, and runs with an
``availableNow`` trigger: process what is new, then stop. Restarting from
the checkpoint resumes where the previous run ended without emitting a row
twice.
"""
