"""Preparing text corpora, conversations and embeddings for language-model training.

The functions that run inside tasks are sent to the executors whole, so this
package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
