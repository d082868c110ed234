"""Energy models applied to observed readings, as column expressions.

Constants are parameters whose defaults are the model's calibration.  NULL inputs
give NULL outputs: ``least``/``greatest`` skip NULLs, so every clamp passes NULL
through explicitly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Joules per bit before adjustment and the adjustment factor of the Wi-Fi energy model.
ENERGY_PER_BIT = 2.2e-7
ENERGY_ADJUSTMENT = 0.95


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c, lo, hi) -> Column:
    """``c`` limited to [lo, hi]; NULL stays NULL (bounds may be columns)."""
    x = _col(c)
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(x.isNotNull() & lo_c.isNotNull() & hi_c.isNotNull(),
                  F.least(F.greatest(x, lo_c), hi_c))


def cpu_power_watts(utilisation, a: float = 0.021, b: float = 0.45) -> Column:
    """CPU watts: ``a * clamp(utilisation, 0, 100) + b``."""
    return F.lit(a) * clamp(utilisation, 0.0, 100.0) + F.lit(b)


def network_joules(observed_mbps, interval_s=None, e_bit: float = ENERGY_PER_BIT,
                   adjustment: float = ENERGY_ADJUSTMENT, divisor: float = 8.0,
                   interval_ms=None) -> Column:
    """Wi-Fi energy of one interval: ``e_bit * adjustment * mbps * 1e6 / divisor * seconds``.

    The interval is given in seconds, or as ``interval_ms`` (then ``* ms / 1000`` is
    applied in that order).  The default divisor of 8 multiplies joules per bit by
    bytes, as the calibrated model does; pass ``divisor=1`` for joules per bit.
    """
    base = F.lit(e_bit) * F.lit(adjustment) * _col(observed_mbps) * F.lit(1e6) / F.lit(divisor)
    if interval_ms is not None:
        return base * _col(interval_ms) / F.lit(1000.0)
    return base * _col(interval_s)


def congestion(hour, peak_phase: float = 15.0, base: float = 0.15, swing: float = 0.85) -> Column:
    """Daily congestion in [0, 1]: ``clamp(base + swing * (sin((hour - phase)/24*2*pi) + 1)/2, 0, 1)``."""
    wave = F.sin((_col(hour) - F.lit(peak_phase)) / F.lit(24.0) * F.lit(2.0) * F.lit(math.pi))
    return clamp(F.lit(base) + F.lit(swing) * (wave + F.lit(1.0)) / F.lit(2.0), 0.0, 1.0)


def transfer_seconds(data_mb, throughput, floor_mbps: float = 0.08) -> Column:
    """Expected transfer time: ``8 * data_mb / max(throughput, floor)``."""
    t = _col(throughput)
    return F.lit(8.0) * _col(data_mb) / F.when(t.isNotNull(), F.greatest(t, F.lit(floor_mbps)))


def delivered_mb(data_mb, loss_percent) -> Column:
    """Data delivered after loss: ``clamp(data_mb * (1 - loss/100), 0, data_mb)``."""
    d = _col(data_mb)
    return clamp(d * (F.lit(1.0) - _col(loss_percent) / F.lit(100.0)), F.lit(0.0), d)


def side_watts(throughput, bias, c, idle: float, per_mbps: float, congestion_gain: float) -> Column:
    """Radio power of one side: ``(idle + per_mbps * throughput) * bias * (1 + gain * c)``."""
    return ((F.lit(idle) + F.lit(per_mbps) * _col(throughput)) * _col(bias)
            * (F.lit(1.0) + F.lit(congestion_gain) * _col(c)))


def watt_hours(watts, duration_s, loss_percent, jitter_ms) -> Column:
    """``W * duration / 3600 * (1 + 0.003 * loss + 0.0015 * min(jitter, 100))``."""
    j = _col(jitter_ms)
    jitter_term = F.when(j.isNotNull(), F.least(j, F.lit(100.0)))
    return (_col(watts) * _col(duration_s) / F.lit(3600.0)
            * (F.lit(1.0) + F.lit(0.003) * _col(loss_percent) + F.lit(0.0015) * jitter_term))
