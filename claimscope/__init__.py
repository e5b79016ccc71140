"""claimscope: healthcare claims validation and cost-growth analytics on Spark.

Every operator takes and returns Spark DataFrames and builds a lazy plan; nothing
is collected to the driver. The subpackages are:

* ``sources``   - declared schemas, readers, writers and catalog publishing;
* ``functions`` - reusable column expressions (PMPM, capped amounts, seeded hashes);
* ``operators`` - cleaning, data-quality checks, growth metrics, drivers,
                  concentration, findings and table transforms;
* ``plans``     - the views, the metric-table builder, stored SQL and batch jobs;
* ``streaming`` - the incremental, restartable claims load.
"""

from claimscope.params import Params

__all__ = ["Params"]
