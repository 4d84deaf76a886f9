"""DataFrame-to-DataFrame operators over listings, observations, payloads and insights."""
