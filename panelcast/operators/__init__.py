"""DataFrame operators: per-series modelling and report tables."""
