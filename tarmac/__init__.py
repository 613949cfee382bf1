"""tarmac: flight-delay regression analytics on Spark.

Composable DataFrame and Spark ML building blocks that turn raw airline
on-time records into a model table, select features by an ANOVA F-test,
and compare linear, ridge, random-forest and gradient-boosted regressions
by held-out RMSE and R² as the number of selected features grows.

Sub-packages:

* ``functions``  column expressions (lenient integers, seasons, dates, CSV fields)
* ``sources``    readers for flight tables, CSV folders and received CSV lines
* ``operators``  DataFrame -> DataFrame steps (cleaning, encoding, selection, models)
* ``plans``      composite jobs built from the operators
* ``streaming``  Structured Streaming jobs over arriving files and requests
"""

__version__ = "0.1.0"
