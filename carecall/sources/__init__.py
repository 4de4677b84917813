"""Readers and writers for the tracker tables and posted event documents."""
