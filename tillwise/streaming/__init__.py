"""Structured Streaming jobs over event files landing in a folder.

Every job reads the landing folder as a file stream (one file per micro-batch,
in arrival order), keeps its progress and state in a checkpoint folder, and
writes through a sink that commits each micro-batch exactly once, so a stop
and restart neither skips nor repeats a file.
"""
