"""Structured Streaming jobs over arriving files.

Sources are folders that new Parquet files land in.  Every job keeps its
progress in a checkpoint folder, so it can be stopped at any point and
started again with the same arguments: files already committed are not read
again and nothing is lost.  Keyed results are written through a changelog
sink (see :mod:`marquee.streaming.sinks`) that is idempotent per micro-batch.
"""
