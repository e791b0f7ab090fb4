"""Models that estimate unreported statistics, fitted with joins, sums and window functions."""

import sys

from pyspark import cloudpickle

# Some models are fitted in tasks. Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
