"""Spark jobs that transform raw hotel booking files into a modelling dataset."""

__version__ = "0.1.0"
