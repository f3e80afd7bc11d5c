"""dukkan: point-of-sale data work for a shop, built on Spark DataFrames.

Subpackages:

* ``dukkan.sources``   -- typed table reads, schema evolution, defaults, versioned store.
* ``dukkan.functions`` -- Column expressions: money, Arabic text, time and ids.
* ``dukkan.operators`` -- DataFrame operators: dedup, integrity, invoices, stock, FIFO,
  offers, catalog, cash, debts and sync.
* ``dukkan.plans``     -- end-to-end jobs over a folder of tables, one per report or write.
* ``dukkan.streaming`` -- Structured Streaming jobs over uploaded change files.
"""

__version__ = "0.1.0"
