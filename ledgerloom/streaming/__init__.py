"""Structured Streaming jobs that process incoming deliveries.

No job uses a watermark, because events can arrive days or years late and must still be processed. Each job
checkpoints its progress and writes micro-batches under their batch IDs, so it can be stopped at any point
and resumed without losing or duplicating rows.
"""
