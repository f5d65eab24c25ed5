"""Company fundamentals, prices and excess-return models on Apache Spark.

Subpackages, in dependency order:

* ``functions``: column expressions.
* ``sources``: readers and writers.
* ``operators``: DataFrame transformations.
* ``ml``: feature scaling, dataset splits and the neural network.
* ``plans``: batch jobs that maintain the data lake tables.
* ``streaming``: Structured Streaming jobs that update the same tables.
* ``queries``: predefined jobs and reports over a directory of input tables.
"""

__version__ = "0.1.0"
