"""ledgerlens: retail-banking analytics as Spark DataFrame jobs.

Every job works on all customers, sessions or questions at once and returns a
lazy DataFrame. One customer is just a filter on the result.

Layout:
    sources/    typed table loading, NDJSON loads and reloads, guarded ad-hoc SQL
    functions/  rule tables (keywords, aliases, prices) and column helpers
    operators/  DataFrame-to-DataFrame jobs, one module per subject
    plans/      jobs that take a table folder, and composed reports
    streaming/  Structured Streaming jobs over the assistant's logs
"""

DEFAULT_AS_OF = "2024-12-31"

__all__ = ["DEFAULT_AS_OF"]
