"""Structured Streaming jobs over task snapshots arriving in load batches.

Each job reads task files as a stream, keeps its state in the streaming
checkpoint (so a stopped job resumes where it left off without counting a
row twice), and updates its result table after every micro-batch.
"""
