"""Readers and writers: project tables, raw till exports, staged CSV objects,
queue messages, bucket notifications and the warehouse."""
