"""DataFrame-to-DataFrame operators over log, response and conversation tables."""
