"""The shared points scale and small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorecraft import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def logistic(logit) -> Column:
    """1 / (1 + exp(-logit))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(logit)))


def pd_to_points(pd, factor: float = config.FACTOR, offset: float = config.OFFSET,
                 clip: float = config.PD_CLIP) -> Column:
    """Points of a probability of default: offset - factor * ln(p / (1 - p)).

    p is first clipped to [clip, 1 - clip]; NULL stays NULL (a NULL is never
    clipped into a value).
    """
    p = _col(pd)
    clipped = (F.when(p < clip, F.lit(clip))
               .when(p > 1.0 - clip, F.lit(1.0 - clip))
               .otherwise(p))
    return F.lit(offset) - F.lit(factor) * F.ln(clipped / (F.lit(1.0) - clipped))


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero, the usual rounding of reported figures."""
    return F.round(_col(c), digits)
