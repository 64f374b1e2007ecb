"""Shared Spark utilities: sessions, checkpoints, size-aware joins and global ordering."""
