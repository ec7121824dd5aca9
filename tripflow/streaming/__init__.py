"""Structured Streaming jobs.

Each builder takes a streaming DataFrame and an output directory and returns a `StreamingJob`.
`run_flows` runs any number of jobs concurrently. The directory holds both the output and the
checkpoint, so rerunning a job with the same directory resumes it.
"""
