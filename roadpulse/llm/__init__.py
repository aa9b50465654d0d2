"""Preparing large text corpora for language-model training.

Search, token storage, archives, scoring, duplicate removal, mixing,
tokenization, page text and language identification, each as Spark jobs
over DataFrames of documents, pages or vectors.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so that
# the package needs to be installed only where jobs are submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
