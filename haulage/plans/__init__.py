"""Batch jobs: DataFrame plans over landed topic tables."""
