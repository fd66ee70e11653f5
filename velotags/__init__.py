"""Bike-share trip analytics and yearly tag reports on Spark.

Raw inputs are text files held as line tables ``(file, line_no, value)``.
``velotags.sources`` parses them into typed tables with quarantines,
``velotags.operators`` holds the reusable DataFrame operators,
``velotags.plans`` the jobs and ``velotags.streaming`` the incremental ones.
"""

__version__ = "0.1.0"
