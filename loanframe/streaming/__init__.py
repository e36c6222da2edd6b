"""Structured Streaming jobs over monthly balance deliveries.

Each job reads a folder of delivery files as a stream, keeps progress in a checkpoint
folder (offsets and operator state), and writes to keyed tables through idempotent
per-batch merges, so a restart after a stop neither loses nor repeats a batch.
"""
