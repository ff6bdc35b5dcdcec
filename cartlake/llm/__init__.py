"""Text preprocessing for language-model training: filtering, deduplication, tokenising and packing.

Nothing else in the library depends on this package. Documents are rows with an integer ``doc_id``
and a ``text``. Throughout the package, null text is treated as empty, texts are never truncated,
and a *word* is a sequence of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
