"""Incremental jobs over arriving files (Structured Streaming).

Each job reads a landing folder as a file stream, keeps its state and progress
in a checkpoint folder on shared storage, and publishes to an output folder.
A stopped job restarted on the same checkpoint resumes where it left off
without losing or double counting rows.
"""
