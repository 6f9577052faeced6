"""Structured Streaming jobs that process incoming reports.

Each job processes the data that has arrived since its last run and then stops, so it can be scheduled at any time.
It stores its checkpoint alongside its tables and resumes from it with exactly-once semantics.
Reports can arrive years late, so no job sets a watermark.
"""
