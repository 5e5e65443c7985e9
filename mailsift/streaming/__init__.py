"""Structured Streaming jobs over the raw line stream.

The stream is read with a declared schema (files landing in a folder, or a
socket for parity with a live producer).  Replayed deliveries are collapsed
by a keyed stateful operator; each micro-batch is then decoded and landed by
``foreachBatch`` into Parquet tables whose partitions are overwritten per
micro-batch, so re-running a batch after a failure changes nothing and a
restart from the checkpoint neither loses nor duplicates rows.
"""
