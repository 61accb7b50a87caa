"""DataFrame-to-DataFrame transformations that neither read from paths nor publish output.

The data may be heavily skewed towards one location. Operators therefore aggregate to a grain that
is bounded per location (days, distinct values or time slots) before sorting within a location.

Operators that iterate, or that measure a table's size before joining it, execute eagerly and store
their intermediate results in the shared checkpoint directory.
"""
