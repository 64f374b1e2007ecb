"""Structured Streaming versions of the incremental jobs.

Each ``start`` returns a running query. By default it processes all available files and then stops;
restarting it resumes from the checkpoint. No watermarks are used, because a submission may arrive
months late and must still be processed.
"""
