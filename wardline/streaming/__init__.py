"""Streaming jobs that reuse the batch plans and resume from their checkpoints with exactly-once semantics.

No stream sets a watermark, because encounters and retries can arrive years late and must still be counted.
"""
