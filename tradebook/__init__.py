"""Set-based Spark jobs for a stock and options trading book.

The package marks stocks and option legs to market from stored quotes, closes
out expired short calls against the trade ledger, screens short calls for early
buy-back, exports and applies prices, and patches and verifies the position
table. Every job is a ``DataFrame -> DataFrame`` plan over whole tables; nothing
is collected to the driver.

Layout:

* ``sources``   -- declared table schemas, readers, versioned table writes,
  export-document parsing.
* ``functions`` -- column expressions shared by the jobs (blank tests, NaN
  handling, symbol grammars, premium parsing, market-close instants).
* ``operators`` -- the jobs themselves, grouped by subject.
* ``plans``     -- runnable jobs that read a data folder, compose operators and
  write their outputs.
* ``streaming`` -- the same jobs fed incrementally by Structured Streaming.
"""

__all__ = ["session"]
