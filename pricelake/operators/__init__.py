"""DataFrame operators shared by the feeds, marts and analyses."""
