"""Offline data preparation: row-level records from legacy summaries, and perturbed test copies."""
