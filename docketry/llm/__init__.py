"""LLM training data preparation: filtering, deduplication, scoring, formatting and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` and return only their own columns, so extra input
columns never cause name collisions. See ``docketry.llm.corpus`` for how null and duplicate ids are handled.
"""

from pyspark import cloudpickle

import docketry

# Pickle the library by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(docketry)
