"""Lets executors run the package from source, without an installed copy."""

from pyspark import cloudpickle

import stagewright.llm

cloudpickle.register_pickle_by_value(stagewright.llm)
