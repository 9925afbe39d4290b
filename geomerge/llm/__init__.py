"""Operators that prepare training text for language models. Nothing else in the library depends on them.

=================== ====================================================================
``warc``            WARC reading and writing, with records grouped into captures
``language``        language identification with a byte-level convolutional network
``quality``         rule-based quality filtering, with a bound on the clean text lost
``jaccard``         near-duplicate document detection by an exact join of shingle sets
``passages``        exact and near-duplicate passage detection across documents
``range_join``      near-duplicate embedding detection by an exact cosine join
``decontamination`` detection of benchmark text in documents
``credentials``     secret detection, including multi-part credentials
``repair``          minimum-cost edits that make conversation roles alternate
``prefix_trie``     deduplicated storage of shared conversation prefixes
``token_counts``    token counting with a persistent cache
``token_files``     token ids stored as Parquet files that support selective reads
``packing``         packing of documents into training sequences
``jobs``            jobs that run each operator over a whole table in a data directory
=================== ====================================================================

Import directly from the submodules, so that a task loads only the libraries that its operator needs.
"""
