"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, pages, chats or
vectors; ``queries`` applies them to whole table folders:

* ``exact_dedup``   groups of texts equal up to white space
* ``url_filter``    host and path rules, and a learned tree of path templates
* ``chat_format``   chats with typed content parts as one training string
* ``mixing``        a mix of sources at target weights
* ``suffix_dedup``  removal of long byte strings that occur more than once
* ``simhash``       near-duplicate groups by fingerprint distance
* ``language``      language identification
* ``bpe``           byte-level byte-pair encoding and decoding
* ``neighbours``    nearest neighbours by cosine
* ``quality``       a quality classifier over document statistics
* ``resampling``    documents drawn for their likeness to target texts
* ``secrets``       credentials, by patterns and by how random a string looks
* ``hard_negatives``  vectors of other labels that score nearly as high as positives
"""
