"""Batched byte-level BPE tokenization: token ids and token counts for every prefix."""
