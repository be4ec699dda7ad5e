"""Restartable Structured Streaming jobs over the registration tables.

Modules: `registrations` (cleaned ingest, monthly counts, vehicles per county),
`updates` (change-feed application) and `extract` (extract-line loading).
"""
