"""DataFrame-to-DataFrame operators for keyed event streams."""
