"""forecheck: verification, diagnosis and prediction of hourly temperature forecast error on Spark.

The package is organised by what a piece of code does:

* ``sources``   reading the raw feeds into typed tables and writing results;
* ``functions`` column expressions (clock handling, rounding, safe ratios);
* ``operators`` DataFrame-to-DataFrame building blocks (verification, changes,
  daily rollups, box statistics, line fits, rankings, curves, features, models);
* ``plans``     end-to-end jobs that read the input tables from a folder and
  return one result DataFrame each.

Every operator keys its groups, windows and joins by ``stationcode`` so one plan
covers all stations at once.
"""

import sys

from pyspark import cloudpickle

# Grouped jobs run functions of this package inside Python workers; pickling
# the package by value ships them with each task, so executors need no
# separate install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["settings"]
