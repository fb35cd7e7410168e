"""promolift: promotion baseline analytics as Spark DataFrame transforms.

The library answers one question for retail point-of-sale data: how many
units would a product have sold in a promotion week had there been no
promotion?  Daily sales are rolled into weekly product series, regular
weeks cannibalized by other promotions in the same category are relabelled,
a baseline is estimated from the nearest clean regular weeks, and long
promotion runs get a seasonal lift that is redistributed by promotion units.

Every step is a ``DataFrame -> DataFrame`` function built from built-in
Spark SQL expressions, so Catalyst can prune, push down and pipeline them.
"""

from promolift.config import PipelineConfig

__all__ = ["PipelineConfig"]
