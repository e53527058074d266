"""DataFrame-to-DataFrame operators of the order flow."""
