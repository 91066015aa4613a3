"""Settings for aggregations whose state is a small, mergeable sketch."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from tagtide.session import temporary_settings

# Distinct-count sketches have 2^13 registers, for a standard error of about 1.1%.
SKETCH_BITS = 13
SKETCHES_PER_TASK = 4096


def raise_sort_fallback_threshold(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily raise the threshold for falling back to sort-based aggregation.

    This lets a task hold a sketch for every month, or every language and year. By default, a task
    that encounters more than 128 groups sorts all of its remaining rows instead.
    """
    conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            SKETCHES_PER_TASK
        )
    }
    return temporary_settings(spark, conf)
