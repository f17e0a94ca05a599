"""Text preprocessing for language model training: deduplication, filtering, tokenization, packing and vector search.

Text operators take a documents DataFrame with an integer ``doc_id`` and a ``text`` column. Reporting operators ignore
all other columns, and filters and transforms pass them through unchanged, so column names can't collide.
"""
