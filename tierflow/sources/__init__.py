"""Control tables, landing listings, feed tables and CSV file sources."""
