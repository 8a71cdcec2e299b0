"""DataFrame transformations, independent of input and output paths.

Most are lazy. Those that reuse an intermediate result or need its size eagerly materialize it to
scratch storage.

All operators make two assumptions about data size. Tables with one row per date are small, since
the data scales with tickers rather than dates. Data keyed only by ticker, list or date may be very
large until it has been reduced to one row per ticker and date.
"""
