"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, language and licence detection, tokenizing and archiving.

Each module holds one operator with its own parameters; ``queries`` applies them to the
standard tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
"""

import sys

from pyspark import cloudpickle

# Functions and classes of this package travel to the executors by value, together with the
# models they hold, so the executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
