"""The curated layer: an append-only Data Vault of hubs, links and satellites."""
