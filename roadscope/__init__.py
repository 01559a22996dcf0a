"""Road-condition inventory analytics on Spark.

District offices deliver workbooks of village road segments: names of the
regency, district and village, the pavement, a declared length, the length in
each of four conditions and the segment's start and end coordinates.  This
library lands those rows as a typed table and answers the questions a
road-condition dashboard asks of it -- totals, shares, the worst segment,
drill-down charts, repair costs, map features and exports -- for one
selection, for every selectable area at once, or for every logged request.

Every function takes and returns Spark DataFrames; the heavy work runs as
Spark jobs (scans, grouping sets, joins, windows) so it scales with the
inventory.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (workbook codecs) travel with the task by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def __getattr__(name):
    if name == "Selection":
        from roadscope.operators.selection import Selection

        return Selection
    raise AttributeError(name)

__all__ = ["Selection"]
