"""Structured Streaming versions of the silver and gold refresh.

Each stream reads raw rows as they arrive and, per micro-batch, merges them into versioned
tables with an idempotent keyed merge (``sources.versions``): only the dates a batch touches
are written anew, readers never see half a batch, late rows update their own date whatever
their lateness, and a micro-batch replayed after a restart changes nothing. Progress is
tracked in the query's checkpoint folder, so a restarted query neither loses nor repeats
input. ``watermark`` shows the bounded-state alternative that closes days and drops rows
arriving too late.
"""
