"""Incremental jobs that update tables as files arrive, instead of running a daily full reload.

The output tables serve as the job state, and each micro-batch is committed atomically.
There is no watermark, so records are never dropped for being late. Replaying a batch is idempotent.
"""
