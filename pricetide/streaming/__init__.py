"""Streaming versions of the batch jobs. Each produces the same tables regardless of micro-batch boundaries."""
