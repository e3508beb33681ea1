"""tabprep: preparing and exploring tabular data at scale on Spark.

``sources`` reads and stores tables, ``functions`` builds column expressions,
``operators`` transforms DataFrames, ``plans`` holds the workload jobs and
``streaming`` keeps the customer feature mart current from streams.
"""

__version__ = "0.1.0"
