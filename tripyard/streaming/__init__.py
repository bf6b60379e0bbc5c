"""Structured Streaming jobs that keep bronze, silver, reports and merges current.

Every job reads landed Parquet files with the declared raw schema, keeps its
progress in a checkpoint folder and writes through ``foreachBatch`` handlers
whose writes are idempotent per micro-batch, so a batch replayed after a stop
or a lost executor changes nothing a second time (exactly-once results).
"""
