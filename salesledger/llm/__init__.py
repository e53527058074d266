"""Operators for preparing language-model training data: quality rules, near duplicates,
repeated passages, personal data, secrets, mixing, tokenizing, chat formatting, top-k search."""

import sys

from pyspark import cloudpickle

# Tasks get the functions of this package with their job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
