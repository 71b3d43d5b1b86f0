"""Structured Streaming jobs: incremental, restart-safe versions of the batch jobs.

Every query keeps its progress and state in a checkpoint folder. Outputs are written
per micro-batch into ``<out>/batch_id=<n>`` with overwrite, so a batch that is replayed
after a stop replaces its own output and nothing is counted twice.
"""
