"""Rank customers by purchase propensity and evaluate the reach of a call budget."""

__version__ = "0.1.0"
