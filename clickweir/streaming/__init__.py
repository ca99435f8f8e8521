"""The speed layer: Structured Streaming jobs over the message log, log files and hits."""
