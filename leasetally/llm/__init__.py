"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and output.

The billing packages do not depend on this package. It is pickled by value and shipped with each task, so it does not
need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
