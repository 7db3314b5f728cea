"""Structured Streaming jobs that update their results incrementally.

Each run processes the files added since the previous run and returns the cumulative result. A job rerun with the same
`output_dir` resumes from its checkpoint. Bordereaux can arrive months late and must still be counted, so no job uses a
watermark; instead the state store holds only aggregates, and any per-row state is kept in a table.
"""
