"""Readers, parsers and writers for raw files, landed feeds, snapshots and documents."""
