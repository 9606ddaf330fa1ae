"""Fleet reliability analytics on Spark.

From hourly sensor telemetry and error, maintenance and failure logs, the
package builds daily machine timelines, rolling anomaly features and
component lifetimes; fits Weibull, Kaplan-Meier, Nelson-Aalen and
time-varying Cox survival models as distributed Spark jobs; and ranks
machines by their risk of component failure.  Every operator takes and
returns DataFrames.
"""

__all__ = ["columns"]
