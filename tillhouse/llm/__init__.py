"""Text preparation for language-model training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package. Its operators share these rules:

* Null text is treated as empty, and text is never truncated.
* Rows with a null id are dropped, since results are reported by id.
* Only the documented columns are read, so other columns may have any name.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
