"""Operators that prepare a text corpus for language model training. Nothing else in the library depends on them."""

import sys

from topicsieve.runtime.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
