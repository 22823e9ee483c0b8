"""The mart layer: a star schema of six dimensions and five facts, built from the vault."""
