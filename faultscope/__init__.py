"""faultscope: equipment failure analytics on Spark.

Reads a raw sensor failure log, a sensor-to-equipment sheet and equipment
records; cleans and profiles them; stores them as partitioned tables; and
answers monthly questions about failures with DataFrame plans that Catalyst
optimises and executors run in parallel.
"""

__version__ = "0.1.0"
