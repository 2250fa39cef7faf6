"""Search-trends warehouse on Spark.

The library turns a property graph of users, regions, trends and search
requests into a dated CSV snapshot, splits the snapshot into an anchor-model
warehouse (anchors, attributes, coded attributes and ties), and builds a
trends mart: for every trend and region, the number of requests, the
requesters' ages and the most popular search texts per gender.

Layout:

* ``sources``   -- input tables, the property graph, CSV snapshots, the warehouse
* ``functions`` -- column expressions (ages, codes, dates, JSON layout)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- the jobs and the named reports built from the operators
* ``streaming`` -- the same reports kept current from a stream of request batches
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
