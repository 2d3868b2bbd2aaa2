"""Structured Streaming branches over message envelopes: keyed trip store, window means, dead letters."""
