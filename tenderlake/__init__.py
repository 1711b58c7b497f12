"""Public-procurement analytics on Spark: from monthly CSV downloads to reports and models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the few Python helpers that run on executors are serialized with
# each task. Executors need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
