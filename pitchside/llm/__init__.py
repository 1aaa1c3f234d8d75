"""Preparing training text at scale: filtering, de-duplication, mixing, tokens."""
