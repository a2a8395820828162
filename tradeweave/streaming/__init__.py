"""Structured Streaming jobs: message and file ingestion, redelivery removal,
dead-letter routing, windowed monitoring and streaming reconciliation.

Every job reads with an explicit schema, keeps its progress in a checkpoint
folder under the shared root and writes through ``foreachBatch`` sinks that
skip a micro-batch already committed, so a restart or a replayed batch never
adds a row twice.
"""
