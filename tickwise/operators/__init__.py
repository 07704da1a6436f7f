"""DataFrame-to-DataFrame operators over bars, quotes, indicators and feeds."""
