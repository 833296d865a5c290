"""Spark-native engine for building, combining and scoring probability forecasts of yes/no events.

Raw entity and history tables become labelled feature tables; expert forecasts are
repaired, scored (log loss, asymmetric score, AUC, Gini) and pooled with a GLM whose
link is an exponential-power distribution applied to noise-corrected information.
Every operator is a DataFrame job; Python runs only inside Arrow-batched tasks.
"""

import sys

from pyspark import cloudpickle

# Functions of this package are shipped to Python workers by value, so executors need
# no installed copy of it whatever their working directory is.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPERTS = ("rlr", "rf", "xgb")
