"""Operators that prepare text for training language models.

Each module holds one operator as a function over DataFrames; ``queries``
applies them to the tables of one folder.  Nothing else in the package
imports this subpackage.

The helpers that run inside tasks travel with the tasks, so executors need
NumPy, pyarrow and the named text libraries, but not this package.
"""

import sys

from enrichspark.session import ship_by_value

ship_by_value(sys.modules[__name__])
