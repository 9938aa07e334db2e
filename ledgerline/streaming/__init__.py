"""Structured Streaming jobs: Bronze ingest, quarantine, live order state and totals.

Each job runs with ``trigger(availableNow=True)`` when called as a query: it
drains what is available, stops, and returns a batch read of its sink.
The same ``start_*`` functions run continuously when ``available_now`` is off.
"""
