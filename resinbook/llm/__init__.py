"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames: scoring, personal data, web
archives, near and exact duplicates, quality, token counts, source mixing and
benchmark decontamination.  ``queries`` applies them to a folder of tables.
Nothing outside this package imports it.
"""

from pyspark import cloudpickle

import resinbook

# Functions that run on executors are shipped with the job, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(resinbook)
