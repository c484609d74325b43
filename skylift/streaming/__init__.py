"""Structured Streaming jobs that ingest files from landing directories.

Each run processes the files added since the previous run and then exits, so it can be scheduled at
any frequency. No watermark is used, because late-arriving data must never be dropped.

State is stored in date-partitioned history tables rather than the executors' state store. Each
micro-batch is merged into the history, and the affected dates are recomputed from it. The merge is
idempotent, so a batch can be safely replayed after a failure.
"""
