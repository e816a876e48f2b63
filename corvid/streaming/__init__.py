"""The histogram, word-count and scoring jobs as Structured Streaming queries.

Every query keeps a checkpoint, so a stopped query resumes where it left off without losing or
recounting rows, and every sink is idempotent per micro-batch, so a batch replayed after a
failure overwrites its own output instead of adding to it.
"""
