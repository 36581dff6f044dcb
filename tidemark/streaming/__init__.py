"""Structured Streaming jobs: triggered incremental loads, keyed tables kept
current from a stream, windowed landing counts and raw-line de-duplication.

Every stream keeps its progress in a checkpoint folder of its own, so a
restart resumes where the last committed batch ended."""
