"""Compact, mergeable sketches for approximate distinct counts without rescanning the chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.vocabulary import explode_term_occurrences

# HyperLogLog with 2**13 registers: a standard error of about 1.2% in at most 8 KiB.
SKETCH_PRECISION = 13


def build_yearly_term_sketches(packed: DataFrame, min_sim: float) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the advert IDs for each year and term."""
    # Sketches ignore null and empty values, so hash the IDs to ensure both are counted.
    sketch = F.hll_sketch_agg(F.xxhash64("job_id"), SKETCH_PRECISION)
    return (
        explode_term_occurrences(packed, min_sim)
        .groupBy("year", "noun_chunk")
        .agg(sketch.alias("sketch"))
    )


def estimate_term_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct adverts per term, deduplicating IDs across all sketched years."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("noun_chunk").agg(estimate.alias("approx_count"))
