"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in Tillbook depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed, not Tillbook itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
