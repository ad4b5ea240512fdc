"""Ready-to-run jobs over a folder of feed tables or a landing directory."""
