"""Operators that prepare documents for language-model training.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, ...) and its job function of (spark, tables_dir). Nothing outside this
package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
