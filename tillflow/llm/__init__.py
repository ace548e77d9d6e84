"""Operators that prepare text corpora for language-model training.

Python code of this package travels with the tasks, so executors need not
have it installed.
"""

import sys

from tillflow._shipping import ship_by_value

ship_by_value(sys.modules[__name__])
