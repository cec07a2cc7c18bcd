"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames: ``bpe`` (byte-pair encoding and
decoding), ``simhash`` (near-duplicate texts), ``decontamination`` (benchmark
passages), ``markov`` (language-model scores), ``chat`` (conversation
formatting), ``sharding``, ``quality`` (a learned text filter),
``boilerplate`` (lines repeated across sites), ``licenses``, ``vectors``
(near-duplicate embeddings), ``conversations`` (repair of turn order),
``secrets`` (passwords, tokens and keys in texts) and ``repeats`` (periodic runs
of words). ``jobs`` applies them to the tables of a data folder.
"""
