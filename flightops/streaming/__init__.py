"""Structured Streaming versions of the batch jobs: same operators, exactly-once sinks, resumable state."""
