"""DataFrame-to-DataFrame operators over holdings lines and the delivery log."""
