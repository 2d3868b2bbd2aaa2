"""Readers at the edge: message envelopes, landed CSV lines, ingest requests, descriptors."""
