"""flightops: flight-delay analytics as Spark DataFrame operators.

Sub-packages:

* ``functions`` - column expressions (text cleaning, dates, clock times, risk bands).
* ``sources``   - readers and writers for the flight tables and result files.
* ``operators`` - DataFrame -> DataFrame building blocks (series windows, summaries,
  features, risk, advice, forecast post-processing).
* ``models``    - boosted-tree training, scoring, recursive and seasonal forecasts,
  per-feature attributions.
* ``plans``     - end-to-end jobs that read a table folder and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
