"""tessera: multi-tenant entity-attribute-value reports on Spark.

Case files, their applicants and their free-form key/value metadata are
joined into facts, the attributes in use are discovered and numbered, and
each tenant's values are pivoted into one wide report row per case file.
Reports can be exported as XLSX workbooks, CSV or Parquet, in batch or as a
Structured Streaming refresh.
"""

__version__ = "0.1.0"
