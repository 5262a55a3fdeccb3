"""DataFrame transforms: anonymization, discovery, contracts, analytics and privacy."""
