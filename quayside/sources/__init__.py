"""Readers for stored tables, lookup tables and raw customs downloads."""

import sys

from pyspark import cloudpickle

# The file readers run on executors. Pickle them by value so they need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
