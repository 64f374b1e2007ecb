"""Test suite for the library. Run with ``python -m pytest tests``."""
