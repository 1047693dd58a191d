"""Structured Streaming: the micro-batch runner for milestone jobs and the
merge-on-read status tables it writes."""
