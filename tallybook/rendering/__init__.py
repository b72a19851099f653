"""QR code and PDF rendering in Arrow batches. This is the only processing that runs outside the JVM."""

import sys

from pyspark import cloudpickle

# Pickle this code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
