"""retentia: customer-retention analytics on e-commerce event data, on Spark.

Subpackages:

* ``sources``: readers for stored tables and raw topic records, versioned sinks;
* ``functions``: Column helpers (typed JSON reads, time arithmetic, ids);
* ``operators``: DataFrame-to-DataFrame building blocks (parsing, sessions,
  profiles, live state, models, alerts);
* ``plans``: jobs of (spark, folder) that read the tables and chain operators;
* ``streaming``: Structured Streaming jobs over the topic records.
"""
