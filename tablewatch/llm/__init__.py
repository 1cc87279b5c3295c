"""Jobs that turn a raw text corpus into training data for language models.

Most operators take ``docs``, a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise:

- Other columns are ignored regardless of name. Operators that filter or rewrite documents pass them through unchanged.
- Null text is treated as an empty string. Texts are never truncated.
- Each row is a document and gets its own result, including duplicate rows and rows with a null or non-unique ``doc_id``.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
