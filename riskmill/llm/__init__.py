"""Prepare a text corpus for language model training.

Nothing else in the library depends on this package. Its operators are:

- ``warc``: read web archives into a table of payload chunks
- ``quality``: text quality filters with thresholds that provably reject few good documents
- ``near_dedup`` and ``substring_dedup``: document-level and substring-level deduplication
- ``language_model``: Kneser-Ney perplexity
- ``mixing``: resample documents so that each source reaches its target size
- ``token_counts``, ``token_files`` and ``packing``: token counts, ID files and training sequences
- ``neighbours``: nearest neighbour search over embeddings

Documents are rows with an integer ``doc_id`` and a ``text``. A word is a run of characters other
than space, tab, line feed, vertical tab, form feed and carriage return.
"""
