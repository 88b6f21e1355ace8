"""Structured Streaming jobs: dedup of stored listings and rate quotes, file-triggered
ingest of id batches, and a price history kept current per micro-batch.

Every job writes through ``foreachBatch`` into versioned tables whose parts are
committed under the micro-batch id, so a replayed micro-batch is skipped and a
restart from the checkpoint neither loses nor doubles rows.
"""
