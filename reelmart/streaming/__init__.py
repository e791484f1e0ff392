"""Structured Streaming load jobs that process all available data and then stop.

Each job stores its tables and checkpoints under one `root` and resumes when restarted with the same
root. Results do not depend on arrival order, micro-batch boundaries or restarts. Late data is always
accepted, so none of the jobs uses a watermark.
"""
