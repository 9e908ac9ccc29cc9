"""Streaming jobs that update features and scores as files arrive, using the same logic as the batch jobs.

Each job stores its checkpoint alongside its output, so a restart resumes without dropping or duplicating
rows. The inputs have no event time and late rows are always included, so no watermarks are used.
"""
