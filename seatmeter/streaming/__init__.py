"""Structured Streaming jobs. Each keeps a warehouse table up to date and resumes from its checkpoint on restart."""
