"""Structured Streaming jobs that keep the engagement metrics current.

The activity log is read as a file stream with a declared schema. Each job
deduplicates with bounded state (``dropDuplicatesWithinWatermark``), and a
``foreachBatch`` sink stores the micro-batch under its batch id and then
recomputes only the periods the batch touched, overwriting those partitions of
the metric stores. Rewriting a batch's own partition makes a replay after a
restart leave every store unchanged.
"""
