"""Operators for preparing language-model training data: filters, deduplication,
fingerprints, scoring, token encoding, packing and chat formatting."""
