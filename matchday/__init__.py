"""Football feed analytics on Spark.

Landed API calls (fixtures, standings, squads, players) are validated, unwrapped
into documents, merged into raw stores (upsert, snapshot replace, append), flattened
into typed entity tables, cleaned into staging views and turned into reports and
dashboard boards. Every step is a DataFrame transformation; jobs in
``matchday.plans`` and ``matchday.streaming`` compose them over a folder of
landing tables.
"""

__version__ = "0.1.0"
