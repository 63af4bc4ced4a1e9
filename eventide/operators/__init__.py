"""DataFrame -> DataFrame operators for keyed event data."""
