"""Batch jobs. Each takes input and output paths and overwrites its previous output on a rerun."""
