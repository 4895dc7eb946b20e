"""Structured Streaming versions of the silver jobs, the quality report and the mart.

Each job reads raw files as they arrive, keeps its progress (and any running state)
in a checkpoint folder, and can be stopped and resumed without losing or repeating
output rows.  ``available_now`` runs process everything present and then stop,
which is how the batch-style entry points use them.
"""
