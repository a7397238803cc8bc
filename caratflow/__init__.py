"""caratflow: Spark jobs for a jewellery web shop's clickstream.

The package turns raw behaviour events, landed JSON lines, a recorded product
crawl and a few lookup tables into a geolocated, catalogued sales star schema
with marts, profiles and data-quality checks.  Every job is a plain function
from DataFrames (or a data folder) to DataFrames, so Catalyst sees one
declarative plan per job.

Layout:
  functions/  column expressions (keys, prices, order ids, addresses, URLs, dates)
  sources/    readers and writers (tables, JSON lines, crawl files, CSV, sinks)
  operators/  the data work, grouped by domain
  plans/      end-to-end jobs and the named queries
  streaming/  Structured Streaming jobs over landed event lines
"""

__version__ = "0.1.0"
