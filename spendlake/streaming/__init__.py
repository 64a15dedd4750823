"""Structured Streaming forms of the ledger, budget, receipt and metric jobs.

Each stream reads arriving Parquet files, keeps its progress (and any state)
in a checkpoint folder, and writes results so that a restart from the
checkpoint neither loses nor repeats work. Per-batch writes are keyed by the
micro-batch id or anti-joined on business keys, so a replayed batch is
harmless.
"""
