"""The release version recorded on stored matches unless the caller overrides it."""

VERSION = "0.1.0"
