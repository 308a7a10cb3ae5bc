"""Operators for preparing language-model training data on Spark.

Each module holds one operator that takes and returns DataFrames:

- ``toxicity``: toxic passages as maximum-scoring segments
- ``set_join``: near-duplicate documents by n-gram Jaccard similarity
- ``sharding``: balanced shards from sampled splitters
- ``quality``: document quality from pairwise preferences
- ``inner_product``: exact top-k inner-product search in norm buckets
- ``secret_scan``: credentials found by pattern and by guess cost
- ``mixing``: interleaving sources to target weights
- ``packing``: cost-balanced token sequences
- ``near_vectors``: near-duplicate embeddings with cover trees
- ``token_files``: document lengths in flat token files
- ``contamination``: benchmark passages found with suffix arrays
- ``vector_codes``: vectors compressed to one byte a part
- ``spelling``: frequent words and the words that they are variants of

``queries`` applies them to the tables of a dataset folder.
"""
