"""Operators that prepare a text corpus for training language models.

Documents have the columns ``doc_id`` and ``text``; web pages have ``page_id``, ``url`` and
``html``. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
