"""Service-desk ticket ingestion, SLA reporting and warehousing on Apache Spark."""

import sys

from pyspark import cloudpickle

from ticketlake.rules import Rules, Scope

__all__ = ["Rules", "Scope"]

# Pickle the Python helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
