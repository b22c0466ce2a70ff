"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface:

    wrappers      main text of web pages, from templates inferred per host
    passages      removal of word passages that earlier documents already hold
    languages     language identification with hyperdimensional profiles
    mixing        mixing sources to target weights by min-cost flow
    licences      licence detection and inheritance along directories
    contamination search for benchmark items inside long documents
    personal      personal data: patterns, checksums and context words
    tokenfiles    token-id files with a minimal perfect hash index
    neighbours    exact Jaccard join of shingle sets and its link components
    fingerprints  order-independent paragraph fingerprints
    toxicity      toxic passages as maximum-scoring segments of token log-odds
    negatives     hard negatives by exact inner products in residue numbers
    whitening     whitening of embeddings by filtered subspace iteration

``words`` and ``work`` are shared helpers; ``corpus`` applies each operator to
the corpus tables with production parameters.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so those need only
# numpy and pyarrow, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
