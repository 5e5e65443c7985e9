"""mailsift: spam/ham mail classification on Spark.

Decodes batches of JSON mail envelopes, cleans and tokenizes their text,
builds word-count features, trains and compares naive Bayes, linear SVM and
random forest classifiers, keeps a linear model up to date as new batches
arrive, and returns predictions and evaluation reports as DataFrames.
Everything runs on Spark SQL, MLlib and Structured Streaming.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions the jobs hand to Spark (UDFs, stateful functions) are
# shipped to the Python workers by value, so executors need no installed
# copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
