"""Operators that prepare text corpora for training language models.

Each module holds one operator: filters for web addresses, toxic documents and
languages; removal of near copies, repeated passages and benchmark passages;
license scans; document fingerprints; chat formatting; and mixing of sources.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
