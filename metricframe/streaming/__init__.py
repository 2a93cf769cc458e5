"""Structured Streaming jobs.

`start_*` functions take streaming DataFrames and an output directory and return the running query.
When restarted on the same directory, they resume from their checkpoint. `stream_*` functions replay
stored tables through those jobs and return the final table.

Sliding windows use Spark's built-in watermarks and state store. Jobs in which idle series keep reporting, keys can
be heavily skewed, or late rows update stored results keep state in tables between micro-batches; see `carried_state`.
"""
