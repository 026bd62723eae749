"""quarry: retrieval, evaluation and LLM-usage analytics as Spark DataFrame jobs.

Document collections, query sets, search runs, relevance judgements and model
call logs are all tables. Search is a top-k similarity join, evaluation is a
join plus an aggregate, a parameter sweep is one more grouping column, and
live monitoring is the same aggregate read as a stream.

Layout:

* ``quarry.functions``  column expressions (tokens, cleaning, vectors, parsing)
* ``quarry.sources``    readers for landed files and tables
* ``quarry.operators``  ``DataFrame -> DataFrame`` building blocks
* ``quarry.plans``      whole jobs over a folder of tables
* ``quarry.streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
