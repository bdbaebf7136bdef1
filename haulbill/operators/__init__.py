"""DataFrame operators of the billing engine."""
