"""Live feeds with Structured Streaming: GPS fixes and uploaded record batches.

Each feed has a streaming ingest that survives restarts (checkpointed
offsets, idempotent per-batch writes) and batch functions that compute the
final answer of every downstream report from the stored table, so a report
can be refreshed at any time and equals what the stream converges to.
"""
