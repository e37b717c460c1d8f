"""Column-level helpers: civil time, the public-holiday rule and text parsing."""
