"""Structured Streaming jobs that incrementally update predictions, queues, features and monitors."""
