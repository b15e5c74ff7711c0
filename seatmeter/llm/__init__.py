"""Training data preparation for language models: deduplication, filtering, scoring, tokenization and packing.

The rest of the library does not depend on this package. Its task code is pickled by value and shipped with each job,
so executors need the third-party dependencies in the ``llm`` extra, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
