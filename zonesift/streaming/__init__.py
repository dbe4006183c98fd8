"""Structured Streaming jobs. Each job checkpoints to its own directory and resumes from it on restart."""
