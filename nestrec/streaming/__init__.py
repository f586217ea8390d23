"""Structured Streaming jobs over the event feed.

The feed is a folder that receives log files (or a Kafka topic with the same ``value``
column). Each job is started with a checkpoint location and a trigger: one-second
micro-batches in production, ``availableNow`` to process what is there and stop.
Writes go through ``foreachBatch`` into the warehouse tables with keyed upserts, which
are idempotent, so a batch replayed after a failure leaves the tables unchanged.
"""
