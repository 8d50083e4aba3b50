"""Structured Streaming jobs: incremental ingest of loan exports, scoring of the
application feed, monthly input drift, and the latest-score table merged from
the score log. Each keeps its progress in a checkpoint under the session's
shared folder, so a stopped job resumes without losing or repeating input.
"""
