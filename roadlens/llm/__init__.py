"""Preparation of text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and the
job that applies it to the standard tables (``documents``, ``pages``,
``embeddings``) below a folder:

  quality_rules   length, symbol, stop-word and line rules in one projection
  near_dedup      groups of documents that share most of their word shingles
  private_data    e-mail, IP, card, phone and context-learned identifiers
  mixing          token budgets over a domain / language / source tree
  packing         token sequences of fixed length with little free space
  token_counts    tokens per document without building token ids
  sharding        shards below a byte limit by extendible hashing
  licences        licence notices by bigram overlap with templates
  vector_search   nearest neighbours through pivot permutations
  vector_codes    short codes for vectors by product quantization
  source_divergence  how the sources of a language differ in their words
  text_scoring    log-probabilities by words and by context mixing
  url_filter      allow/block rules, then a character language model

Nothing else in the library imports this package.
"""
