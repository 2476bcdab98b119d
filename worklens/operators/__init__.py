"""DataFrame transformations, listed in pipeline order.

Chunk extraction:
    ``extraction``, ``language_model``, ``word_model``, ``phrase_batches``, ``chunks``, ``features``
Classification and aggregation:
    ``vocabulary``, ``classification``
Sector allocation and valuation:
    ``sectors``, ``raking``, ``valuation``
Reporting:
    ``intensity``, ``league_tables``, ``attribution``, ``quality``, ``audit``
Evaluation and tuning:
    ``sweeps``, ``calibration``, ``uncertainty``, ``anchors``, ``variants``, ``sampling``
Incremental updates:
    ``deliveries``, ``sketches``
Shared utilities:
    ``joins``, ``ranking``, ``reshaping``, ``similarity_links``, ``components``

Most are lazy and only build a query plan. Those that measure a lookup table, iterate or reuse a
result trigger Spark jobs when called, and store intermediate data in ``spark.checkpoint.dir``.
"""
