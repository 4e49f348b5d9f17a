"""Structured Streaming jobs over the release feeds.

Each job keeps its per-key state in Spark's checkpointed state store
(``groupBy`` aggregations in update mode), hands every micro-batch of
changed keys to ``foreachBatch`` and upserts them into a stored table
(:mod:`foodlens.sources.upsert`). A restart with the same checkpoint folder
resumes where the last committed batch ended; a replayed batch rewrites
the same snapshot, so nothing is lost or counted twice. No watermark is
set: releases apply however late they arrive.
"""
