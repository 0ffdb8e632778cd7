"""tallyloom: batch and streaming analytics jobs on Spark DataFrames.

Four job families share one library:

* workforce reports over raw employee and department lines,
* yearly weather statistics over fixed-width observation records,
* word counts over lines of free text with configurable removal patterns,
* byte-range extraction from stored files.

``tallyloom.sources`` turns raw line tables into typed tables,
``tallyloom.functions`` holds the column expressions they share,
``tallyloom.operators`` holds DataFrame-in, DataFrame-out operators,
``tallyloom.plans`` wires them into jobs over a folder of tables and
``tallyloom.streaming`` keeps results current from streams.
"""

__version__ = "0.1.0"
