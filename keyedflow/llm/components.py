"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id in ``links`` (a, b).

    Every round passes the smallest label to the neighbours and then follows the
    label's own label, so long chains shorten fast. Only a count reaches the driver."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        heard = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("heard"))
        new = labels.join(heard, "id").select("id", "component", F.least("component", "heard").alias("next"))
        above = labels.select(F.col("id").alias("next"), F.col("component").alias("above"))
        new = new.join(above, "next", "left").select("id", F.least("next", "above").alias("component"), (F.least("next", "above") < F.col("component")).alias("changed"))
        new = stored(new, "labels")
        labels = new.drop("changed")
        if new.where("changed").isEmpty():
            return labels
