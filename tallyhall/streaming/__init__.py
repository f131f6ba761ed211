"""Structured Streaming jobs.

Rows can arrive days late and must still be counted, so no job uses a watermark to drop data. Job state is stored
in partitioned tables, and each micro-batch reads only the partitions it affects. Results are independent of batch
boundaries, file order and restarts.
"""
