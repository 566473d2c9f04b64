"""DataFrame-to-DataFrame operators.

Stateless operators work on tables and on streaming DataFrames alike.

- ``ingest``      decode rating lines, vector lines and JSON messages
- ``batches``     per-batch deduplication and sampling of messages
- ``assignments`` segment log replay, tagging views with segments
- ``audience``    cumulative views, running counts, presence, viewers
- ``store``       presence marks read back from a key-value dump
- ``words``       tokens, word frequencies and windowed word counts
- ``requests``    delivery requests for the rating service
- ``factors``     ALS factorisation and factor statistics
- ``clustering``  k-means, nearest centres, costs and model selection
- ``running``     skew-tolerant running totals
- ``sinks``       writers for tables, outboxes, stores and topics
"""
