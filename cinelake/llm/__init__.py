"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``jobs`` holds
the runnable jobs ``(spark, input_dir)`` that apply them to whole tables.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so they run even
# where the workers cannot import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
