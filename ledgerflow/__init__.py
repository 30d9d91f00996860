"""ledgerflow: retail-banking data jobs on Apache Spark.

The package audits, settles and reports on a bank's customer, account, device
and payment tables.  Every public function takes and returns Spark
DataFrames; nothing is collected to the driver except scalar counts that steer
an iteration.
"""

from ledgerflow.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
