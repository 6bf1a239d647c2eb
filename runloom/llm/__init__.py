"""Operators that turn a raw corpus into training data for language models.

==================  ==========================================================================
``host_rules``      rule-based quality checks and host-level filtering decisions
``quality``         quality classifier based on document statistics
``toxicity``        convolutional toxicity classifier with per-language thresholds
``ngram_model``     scoring with an n-gram language model trained on the corpus itself
``simhash``         near-duplicate document clustering
``repeats``         passage-level deduplication across the corpus
``pii``             PII detection and masking
``mixing``          sampling rates that rebalance domains to target weights
``bpe``             BPE token encoding and decoding
``search``          exact top-k search by inner product
``near_vectors``    near-duplicate embedding clustering by cosine similarity
``periodic``        detection and collapsing of consecutively repeated word sequences
``lexical_search``  ranked keyword search over the index built by ``lexical_index``
``queries``         entry points that apply each operator to a directory of corpus tables
==================  ==========================================================================

A document is a row with ``doc_id`` and ``text`` columns. All operators treat null text as empty, and their output
columns overwrite input columns of the same name.
"""
