"""Column builders: keyed digests, masks, parsers and detection rules."""
