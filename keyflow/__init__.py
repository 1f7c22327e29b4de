"""keyflow: keyed event-stream and listing analytics on Spark.

The package reads delimited listing events from Kafka or files, tags them
against allow-lists with one-hash Bloom filters, tracks frequent keys with
mergeable Misra-Gries summaries that survive restarts, builds and applies key
dictionaries, and trains, evaluates, saves and streams a random-forest
regressor.

Layout:
  functions/  column expressions (string hash, field splitting, numbers)
  sources/    readers and writers (feed, listing lines, dictionaries)
  operators/  DataFrame-to-DataFrame transformations (tables and streams)
  streaming/  stateful streaming operators and sinks
  plans/      end-to-end jobs and the named queries built on them
"""

__version__ = "0.1.0"
