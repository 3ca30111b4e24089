"""Structured Streaming jobs that update tables incrementally.

The jobs accept arbitrarily late data, so none uses a watermark. Results are independent of arrival
order and batch boundaries, and a job restarted on the same folder resumes from its checkpoint
without losing or duplicating rows.
"""
