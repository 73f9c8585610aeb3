"""Text corpus preparation for language model training. Nothing else in the library imports this package.

``warc``     web archives, and the metadata and plain-text records derived from their responses
``quality``  document quality rules, and the label model that weights their votes
``dedup``    line and sentence span deduplication, and near-duplicate detection for texts and vectors
``tokens``   byte-level BPE, and Parquet files of token ids
``layout``   balanced shards and padded batches
``support``  shared utilities
``queries``  queries that run each operator on its input table in a data directory
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors need only third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
