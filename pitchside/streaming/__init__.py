"""Structured Streaming jobs built from the batch operators.

Inputs are file streams of landed tables; every job checkpoints to a folder
the caller names under the cluster's shared checkpoint root. Stateful steps
are keyed (by fixture, or fixture and team), so state spreads across the
cluster and expires after a configurable time.
"""
