"""silokit: Spark jobs for the telemetry of a fleet of climate-controlled grain stores.

Every operator is a function from DataFrame to DataFrame keyed by ``channel_id``;
one channel reproduces a single store. The sub-packages are:

* ``sources``   - landed feed pages, the readings archive, CSV snapshots, outbound records
* ``functions`` - column expressions shared by the operators (parsing, rules, formats)
* ``operators`` - cleaning, resampling, profiling, features, anomalies, forecasts,
                  alert rules and fan-policy backtests
* ``plans``     - whole jobs that chain the operators and write their results
* ``streaming`` - the same rules on Structured Streaming sources
"""

__all__ = ["config"]
