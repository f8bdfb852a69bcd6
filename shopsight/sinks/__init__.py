"""Sinks: committed table versions and report export."""
