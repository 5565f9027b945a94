"""Structured Streaming jobs. Each takes streaming DataFrames and recovers from its checkpoint on restart."""
