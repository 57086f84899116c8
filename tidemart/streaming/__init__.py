"""Incremental and streaming jobs: landing copies, keyed change logs, micro-batch merges and restatement."""
