"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. See ``corpus`` for null and duplicate ID handling.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
