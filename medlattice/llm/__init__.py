"""Corpus preparation for language model training: deduplication, filtering, scans, tokenizers and archives.

A corpus is a DataFrame with a bigint ``doc_id`` and a string ``text``. All operators follow the same conventions:

- Null text is treated as an empty string, and texts are never truncated.
- Each row is a separate document, even if its id is null or the entire row is duplicated.
- Extra columns may have any name. Reports omit them, and filters (``drop_...``) pass them through unchanged.
- An empty corpus produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
