"""amity: friendship-graph analytics on Spark DataFrames.

The library turns raw adjacency and profile exports into mutual-friend
results, rankings and reports.  Every operator is a function from
DataFrames to a DataFrame built from Spark built-ins, so Catalyst plans the
whole job and nothing passes through the Python driver.

Subpackages:

* ``sources``   - declared-schema readers for the exports and saved stages.
* ``functions`` - column expressions: line parsing, dates, text layouts.
* ``operators`` - the table operators (edges, pairs, intersections, ages...).
* ``plans``     - end-to-end jobs that read inputs and write text outputs.
* ``streaming`` - incremental jobs kept current as lines keep arriving.
"""

__version__ = "0.1.0"
