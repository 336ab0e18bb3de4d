"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Except for the preview, these jobs never drop late data, so their results do not depend on micro-batch boundaries or
arrival order. That rules out watermarks, without which Spark never evicts state. Unbounded state is therefore kept in
partitioned tables, and the state store holds only state that is bounded by the size of the master data.
"""
