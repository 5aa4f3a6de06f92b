"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Sales can arrive months late or be reversed, so no job uses a watermark that would drop late data. Each job stores its
checkpoint in its output folder and, when restarted on that folder, resumes without losing or duplicating rows.
"""
