"""Preparing text corpora for language-model training: near duplicates, source
mixing, sequence packing, sharding, language identification, language-model
scores, licence and quality checks, vector search and chat formatting."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors don't need
# this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
