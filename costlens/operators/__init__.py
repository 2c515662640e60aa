"""DataFrame operators over billing lines, accounts and saved responses."""
