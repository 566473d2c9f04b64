"""marquee: audience analytics for a movie service, written as Spark jobs.

The library learns taste segments from ratings (ALS factors clustered with
k-means), tags view events with the viewer's segment, and reports cumulative
views and currently present viewers per segment and item, on tables and on
streams. It also decodes and forwards rating events, counts words over
tumbling and sliding windows, and provides model diagnostics.

Sub-packages:

- ``sources``   readers for tables, text files, topic streams and store dumps
- ``functions`` column expressions shared by the operators (parsing, keys)
- ``operators`` DataFrame-to-DataFrame jobs, usable on tables and streams
- ``plans``     multi-step batch jobs built from the operators
- ``streaming`` Structured Streaming services with checkpoints and sinks
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
