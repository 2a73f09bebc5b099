"""regloom: register-map workbooks as Spark DataFrames.

The package turns hardware register descriptions, written as spreadsheets or
already decoded into tables, into queryable register tables, a diagnostics
table and one IP-XACT (IEEE 1685-2014) XML document per component.

Subpackages:

* ``functions`` -- Column expressions that parse register-map text.
* ``sources``   -- readers for the tabular corpus and for uploaded .xlsx files,
  and the XML document sink.
* ``operators`` -- DataFrame transformations: the register chain, address
  blocks, validation, XML rendering and reports.
* ``plans``     -- end-to-end jobs built from the operators.
* ``streaming`` -- the Structured Streaming conversion of arriving files.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers (file decoding in ``mapInArrow``,
# the streaming batch function) are shipped with the task by value, so
# executors need not have the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
