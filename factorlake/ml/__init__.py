"""The return model: cleaning, scaling, splitting, data-parallel training and scoring."""

from pyspark import cloudpickle

from factorlake.ml import network

# This module runs inside tasks. Pickle it by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(network)
