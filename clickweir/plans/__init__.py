"""Batch jobs: the batch layer, log replay and archive maintenance."""
