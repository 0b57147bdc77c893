"""Prepare text corpora and their embeddings for language model training.

Label and filter: ``language``, ``quality``, ``licenses``, ``token_counts``, ``filters``, ``filter_audit``.
Deduplicate, search and compress: ``line_dedup``, ``minhash``, ``embedding_dedup``, ``top_k``, ``vector_codes``.
Assemble: ``mixing``, ``packing``, ``sharding``.

``queries`` applies each operator to the tables in a data directory. Nothing else in the library depends on this package.
"""
