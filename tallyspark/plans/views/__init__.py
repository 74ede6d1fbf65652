"""Stored-view jobs: search, summaries, serving, snapshots (``jobs``, ``store``, ``build``)."""
