"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. A *word* is
a run of characters other than space and U+0009 to U+000D. The rest of ebbtide does not depend on
this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
