"""Structured Streaming jobs: monthly fact refresh, staged CSV ingest, windowed departures.

Every attempt at a micro-batch writes its own ``batch_id=N/attempt=<id>`` folders and then a
commit marker; readers see committed attempts only, so a restart after a failure never
applies a batch twice and nothing is deleted. Progress lives in the query checkpoint; a run
ledger records what each batch did.
"""
