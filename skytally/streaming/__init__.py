"""Structured Streaming jobs. Each `start_...` function returns its running queries.

Jobs that process graded readings take a `source` stream of either the graded topic's JSON
messages or typed readings. All jobs resume from their checkpoint on restart.
"""
