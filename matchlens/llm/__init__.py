"""Preparing text corpora for training language models.

Each module holds one operator on a DataFrame of documents: filters
(toxicity, repeated lines and passages, near duplicates, benchmark passages),
scans (licences, secrets), encoders and fingerprints. The operators take a
DataFrame and column names; `jobs` applies them to a folder of tables.

Code that runs in Python workers is shipped with the job, so executors need
not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
