"""Structured Streaming jobs: deliveries and lab results read as streams,
kept in keyed tables through ``foreachBatch`` upserts with checkpointed
restart."""
