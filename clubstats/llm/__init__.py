"""Text corpus preprocessing for language-model training.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. Unless an operator states otherwise:

* null text is treated as empty, and text is never truncated;
* IDs may be null or duplicated, and every row is processed;
* empty input returns an empty result with the usual schema;
* extra columns never affect results, regardless of name. Filters pass them through, and reports drop them.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
