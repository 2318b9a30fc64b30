"""Prepare text corpora for training language models.

Use ``extraction``, ``quality``, ``simhash``, ``repeats`` and ``embeddings`` to clean and
deduplicate; ``mixing`` and ``sharding`` to mix and shard; and ``packing``, ``token_store`` and
``chat`` to format training data. ``queries`` applies each of them to a directory of tables. The
rest of the library does not depend on this package.
"""
