"""Structured Streaming versions of the reports that must stay current.

Monthly flight files, yearly market files (and their amendments) and income
filings keep landing in a folder. Each streaming job reads new files once, in
arrival order, keeps its progress in a checkpoint folder so that a restart
neither loses nor double counts a file, and publishes results through
idempotent per-batch writes.
"""
