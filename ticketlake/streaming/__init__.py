"""Streaming jobs. Each resumes from its checkpoint and stops on a write failure instead of skipping the batch."""
