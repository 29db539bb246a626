"""Incremental and streaming upkeep of the history as landings arrive."""
