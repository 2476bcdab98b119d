"""Job progress metrics, logged to the ``worklens`` logger at INFO level."""

import json
import logging
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger("worklens")


def report(title: str, metrics: Any) -> Any:
    """Log metrics under a title and return them untruncated as plain Python values.

    A DataFrame is collected to the driver, so it must be a summary with one row per year or code.
    For results that grow with the data, publish the table and report its
    ``worklens.sources.versions.VersionedTable.summary`` instead.
    """
    if isinstance(metrics, DataFrame):
        rows = metrics.repartition(1).sortWithinPartitions(*metrics.columns).collect()
        metrics = [row.asDict(recursive=True) for row in rows]
    log.info("%s: %s", title, json.dumps(metrics, default=str, ensure_ascii=False))
    return metrics


class ObservedMetrics:
    """Aggregate metrics collected during another action on ``rows``, to avoid an extra scan."""

    def __init__(self, df: DataFrame, **metrics: Column):
        self._frame, self._observation = df, Observation()
        self._figures = [metric.alias(name) for name, metric in metrics.items()]
        self.rows = df.observe(self._observation, *self._figures)

    def figures(self) -> dict[str, Any]:
        """Return the metrics by name. Call after the first action that fully scans ``rows``."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark prunes the observation from the plan when it detects an empty result.
            return self._frame.agg(*self._figures).first().asDict()
