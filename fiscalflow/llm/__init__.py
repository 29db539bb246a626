"""Operators for preparing large text corpora: token counts, quality rules,
vector search, duplicate removal, page text, byte-pair encoding, toxicity and
sequence packing. Each module holds one operator; ``jobs`` applies them to the
landed tables."""
