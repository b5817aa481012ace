"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame. ``queries`` applies them to a directory of
tables, and ``python -m pulsemart.llm`` runs those jobs from the command line.

Unless documented otherwise, an operator returns one row per input row, including duplicate rows and
rows with a null id. It treats null text as empty, returns no rows for empty input and accepts extra
columns with any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
