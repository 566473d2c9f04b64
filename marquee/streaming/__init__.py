"""Structured Streaming services.

Every service starts a checkpointed query and writes its results under an
output folder; a matching ``read_*`` function turns that folder into the
service's current result. Sinks are idempotent per micro-batch (a replayed
batch overwrites its own ``batch_id=<n>`` folder) or are Spark's exactly-once
file sink, so a stop and restart on the same checkpoint neither loses nor
repeats rows.

- ``topics``    capture topics, keep values, preview batches
- ``ingest``    decode view and rating topics into tables plus a quarantine
- ``audience``  per-batch counts, cumulative and running views, live viewers
- ``forward``   the rating forwarder's outbox and delivery
- ``words``     tumbling and sliding word counts
- ``services``  the segment audience service from ratings files to counts
"""
