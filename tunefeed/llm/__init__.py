"""Operators for preparing text corpora that language models train on:
sharding, language identification, private-data replacement, packing,
quality rules, subword segmentation, HTML rendering, language-model scoring
and duplicate removal.

Every operator takes and returns DataFrames. ``queries`` holds ready jobs
over a tables folder. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Python workers need not have this package installed: its functions are sent
# to them with each job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
