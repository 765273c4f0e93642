"""Trajectories, motion features and driver identification from a fleet's GPS logs, on Spark."""

import sys

from pyspark import cloudpickle

# Serialize Python worker code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
