"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators read only their
documented columns, so other columns may have any name. Empty input produces an empty result with
the usual schema. Each operator documents how it handles nulls, ties and duplicate rows.

Nothing else in tabvote imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
