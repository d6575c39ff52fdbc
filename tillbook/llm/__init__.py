"""Text corpus preprocessing for language model training.

All operators take and return DataFrames and follow these conventions:

* Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
* An added column overwrites any input column of the same name. Unrelated input columns do not affect the result.
* Empty input produces an empty result with the usual schema.
"""

import sys

from tillbook.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
